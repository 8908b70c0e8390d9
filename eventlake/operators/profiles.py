"""Flattening user documents into profiles, in three ways.

* strict: every one of the fifteen paths must exist under object parents;
  otherwise the record is rejected. Leaves may be null.
* lenient: a missing or empty parent gives null fields; a parent that is
  some other non-object value rejects the record.
* contact: first name, last name and email only.

Each flattener takes a DataFrame with a parsed ``doc`` VARIANT (see
:func:`eventlake.functions.documents.with_document`). The document is
navigated in stages (first result, parents, leaves, their JSON kinds), each
stored in its own column, so every lookup runs once per record and the plan
stays small however many fields read the same value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.documents import ARRAY, OBJECT, at, display, kind, text, truthy
from ..functions.jsonfn import encode_json
from ..schemas import CONTACT_FIELDS, USER_PATHS

# Output field -> document path, shared by the strict and lenient profiles.
PROFILE_PATHS = [
    ("first_name", "name.first"), ("last_name", "name.last"), ("gender", "gender"),
    ("address", None), ("postcode", "location.postcode"), ("email", "email"),
    ("username", "login.username"), ("dob", "dob.date"),
    ("registered_date", "registered.date"), ("phone", "phone"),
    ("picture", "picture.medium"),
]
PARENTS = ["name", "location", "location.street", "login", "dob", "registered", "picture"]


def _col_name(path: str) -> str:
    return path.replace(".", "__")


def _p(path: str) -> Column:
    """Staged parent value."""
    return F.col("_p_" + _col_name(path))


def _pk(path: str) -> Column:
    return F.col("_pk_" + _col_name(path))


def _l(path: str) -> Column:
    """Staged leaf value."""
    return F.col("_l_" + _col_name(path))


def _lk(path: str) -> Column:
    return F.col("_lk_" + _col_name(path))


def first_result(doc: Column) -> Column:
    """``results[0]`` of a parsed response; SQL null when there is none."""
    return at(doc, "results[0]")


def results_nonempty_array(doc: Column) -> Column:
    r = at(doc, "results")
    return (kind(r) == ARRAY) & at(r, "[0]").isNotNull()


def navigate(df: DataFrame) -> DataFrame:
    """Add staged columns: first result ``_u`` and its kind, each parent and
    leaf of the fifteen paths with its kind, and ``_results_ok``."""
    doc = F.col("doc")
    df = df.select("*", first_result(doc).alias("_u"),
                   results_nonempty_array(doc).alias("_results_ok"))
    u = F.col("_u")
    df = df.select("*", kind(u).alias("_uk"),
                   *[at(u, p).alias("_p_" + _col_name(p)) for p in PARENTS if "." not in p])
    df = df.select("*", at(_p("location"), "street").alias("_p_location__street"))
    df = df.select("*", *[kind(_p(p)).alias("_pk_" + _col_name(p)) for p in PARENTS])
    leaves = []
    for path in USER_PATHS:
        if "." in path:
            parent, leaf = path.rsplit(".", 1)
            leaves.append(at(_p(parent), leaf).alias("_l_" + _col_name(path)))
        else:
            leaves.append(at(u, path).alias("_l_" + _col_name(path)))
    df = df.select("*", *leaves)
    return df.select("*", *[kind(_l(p)).alias("_lk_" + _col_name(p)) for p in USER_PATHS])


def _staged(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("_")]


def keep_where(df: DataFrame, ok: Column, columns: list[Column]) -> DataFrame:
    """Select ``columns`` of the rows where ``ok`` holds.

    Written as a generator over a one-element array rather than a filter: a
    filter would be pushed below the staged projections with every staged
    expression copied into its condition, undoing the staging.
    """
    picked = F.array_compact(F.array(F.when(ok, F.struct(*columns))))
    return df.select(F.inline(picked))


def _leaf_text(path: str) -> Column:
    return text(_l(path), _lk(path))


def _leaf_display(path: str) -> Column:
    return display(_l(path), _lk(path))


def _leaf_truthy(path: str) -> Column:
    return truthy(_l(path), _lk(path))


# -- strict ---------------------------------------------------------------

def strict_ok() -> Column:
    """All fifteen paths exist and every parent on the way is an object."""
    cond = F.col("_results_ok") & (F.col("_uk") == OBJECT)
    for p in PARENTS:
        cond = cond & (_pk(p) == OBJECT)
    for p in USER_PATHS:
        cond = cond & _l(p).isNotNull()
    return cond


def strict_address() -> Column:
    """'number name, city, state, country'; a null part prints as None, and 0
    and empty strings stay."""
    parts = [_leaf_display(p) for p in (
        "location.street.number", "location.street.name", "location.city",
        "location.state", "location.country")]
    return F.format_string("%s %s, %s, %s, %s", *parts)


def _strict_columns(address: Column) -> tuple[list[Column], Column]:
    """The eleven fields as text, and the published JSON with the postcode in its JSON type."""
    fields, payload = [], []
    for name, path in PROFILE_PATHS:
        out = "post_code" if name == "postcode" else name
        fields.append((address if path is None else _leaf_text(path)).alias(out))
        payload.append((address if path is None else _l(path)).alias(out))
    return fields, encode_json(F.struct(*payload))


def strict_profile(df: DataFrame, keep: list[str]) -> DataFrame:
    """Strict profiles of records that pass :func:`strict_ok`.

    ``payload`` is the published JSON: the eleven fields with nulls kept and
    the postcode in its JSON type.
    """
    rows = navigate(df)
    rows = keep_where(rows, strict_ok(), [*map(F.col, keep), *map(F.col, _staged(rows)),
                                         strict_address().alias("_address")])
    fields, payload = _strict_columns(F.col("_address"))
    return rows.select(*keep, *fields, payload.alias("payload"))


def strict_outcome(df: DataFrame, keep: list[str]) -> DataFrame:
    """Every record once: its strict ``profile`` (fields and payload), or null and the ``reason``."""
    rows = navigate(df)
    rows = rows.select("*", reject_reason(strict_ok()).alias("reason"),
                       strict_address().alias("_address"))
    fields, payload = _strict_columns(F.col("_address"))
    return rows.select(*keep, "reason", F.when(
        F.col("reason").isNull(), F.struct(*fields, payload.alias("payload"))).alias("profile"))


# -- lenient --------------------------------------------------------------

def _parent_usable(path: str) -> Column:
    """A parent read with ``or {}``: falsy values act as an empty object, any
    other non-object value cannot be read."""
    return (~truthy(_p(path), _pk(path))) | (_pk(path) == OBJECT)


def lenient_ok() -> Column:
    ok = F.col("_results_ok") & (F.col("_uk") == OBJECT)
    for p in ["name", "location", "login", "dob", "registered", "picture"]:
        ok = ok & _parent_usable(p)
    return ok & ((_pk("location") != OBJECT) | _parent_usable("location.street"))


def lenient_address() -> Column:
    """Non-empty parts joined with ', ': 'number name' when the number is set
    and non-zero and the name non-empty, else the name alone; then city, state
    and country. Null when no part remains."""
    num, name = "location.street.number", "location.street.name"
    street = (F.when(_leaf_truthy(num) & _leaf_truthy(name),
                     F.concat_ws(" ", _leaf_display(num), _leaf_display(name)))
              .when(_leaf_truthy(name), _leaf_display(name)))
    rest = [F.when(_leaf_truthy(p), _leaf_display(p))
            for p in ("location.city", "location.state", "location.country")]
    return F.nullif(F.concat_ws(", ", street, *rest), F.lit(""))


def lenient_profile(df: DataFrame, keep: list[str], pretty: bool = True,
                    extra: dict[str, str] | None = None) -> DataFrame:
    """Lenient profiles; ``text`` is the record as indented JSON.

    ``extra`` adds more columns by path among the fifteen (for example the
    country).
    """
    rows = navigate(df)
    rows = keep_where(rows, lenient_ok(), [*map(F.col, keep), *map(F.col, _staged(rows)),
                                          lenient_address().alias("_address")])
    fields, payload = [], []
    for name, path in PROFILE_PATHS:
        if path is None:
            fields.append(F.col("_address").alias(name))
            payload.append(F.col("_address").alias(name))
        else:
            fields.append(_leaf_text(path).alias(name))
            payload.append(_l(path).alias(name))
    more = [_leaf_text(p).alias(n) for n, p in (extra or {}).items()]
    return rows.select(*keep, *fields, *more,
                       encode_json(F.struct(*payload), pretty=pretty).alias("text"))


# -- contact --------------------------------------------------------------

def contact_ok() -> Column:
    return (F.col("_results_ok") & (F.col("_uk") == OBJECT) & truthy(F.col("_u"), F.col("_uk"))
            & _parent_usable("name"))


def contact_profile(df: DataFrame, keep: list[str]) -> DataFrame:
    """Contacts: the first result must be a non-empty object, and its ``name``
    an object or empty; ``payload`` holds exactly the three fields."""
    first, last, email = "name.first", "name.last", "email"
    return keep_where(navigate(df), contact_ok(), [
        *map(F.col, keep), _leaf_text(first).alias("first_name"),
        _leaf_text(last).alias("last_name"), _leaf_text(email).alias("email"),
        encode_json(F.struct(_l(first).alias("first_name"), _l(last).alias("last_name"),
                             _l(email).alias("email"))).alias("payload")])


# -- what a flow sends --------------------------------------------------------

def sent_record(kind: str) -> tuple[Column, Column]:
    """For navigated records: whether a flow of ``kind`` (strict, contact or lenient) sends
    one, and its JSON text."""
    if kind == "strict":
        return strict_ok(), _strict_columns(strict_address())[1]
    if kind == "contact":
        return contact_ok(), encode_json(F.struct(*[
            _l(path).alias(name) for name, path in PROFILE_PATHS if name in CONTACT_FIELDS]))
    return lenient_ok(), encode_json(F.struct(*[
        (lenient_address() if path is None else _l(path)).alias(name)
        for name, path in PROFILE_PATHS]), pretty=True)


def reject_reason(shape_ok: Column) -> Column:
    """Why a navigated record is not emitted; null if it is."""
    return (F.when(F.col("doc").isNull(), "not_json_object")
            .when(~F.coalesce(F.col("_results_ok"), F.lit(False)), "no_results")
            .when(F.col("_uk") != OBJECT, "result_not_object")
            .when(~F.coalesce(shape_ok, F.lit(False)), "bad_shape"))

