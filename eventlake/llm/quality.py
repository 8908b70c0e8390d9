"""Text quality from how well good and bad text predict a document.

Two Zstandard dictionaries are built, one from text labelled good and one from
text labelled bad. A document is compressed with each, in short blocks, so
that it can't become its own dictionary. The difference of the two sizes,
normalised by the larger, says which kind of text it resembles; a logistic
curve over it and the sizes for each byte, fitted to other labelled text, turns
it into the probability of the label "good".
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_rows

SAMPLE = 2000  # labelled texts for each class: half for its dictionary, half for the curve
DICTIONARY = 32_768
BLOCK = 512
THRESHOLD = 0.7


@dataclass
class Model:
    """What scoring needs: about 64 KB, whatever the size of the corpus."""

    good: bytes
    bad: bytes
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    learned: bool = True  # false without labelled texts of both kinds


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    kind = zstandard.DICT_TYPE_AUTO if dictionary else zstandard.DICT_TYPE_RAWCONTENT
    return zstandard.ZstdCompressor(
        level=3, dict_data=zstandard.ZstdCompressionDict(dictionary, dict_type=kind),
        write_content_size=False, write_dict_id=False, write_checksum=False)


def build_dictionary(texts: list[bytes]) -> bytes:
    """A dictionary of these texts; where they are too few to train one, their own bytes."""
    try:
        return zstandard.train_dictionary(DICTIONARY, texts).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[-DICTIONARY:]


def measures(text: bytes, good: zstandard.ZstdCompressor,
             bad: zstandard.ZstdCompressor) -> tuple[float, float, float, float]:
    """Normalised size difference, both sizes a byte, and the text's length on a log scale."""
    blocks = [text[at:at + BLOCK] for at in range(0, len(text), BLOCK)]
    with_good = sum(len(good.compress(block)) for block in blocks)
    with_bad = sum(len(bad.compress(block)) for block in blocks)
    length = max(1, len(text))
    return ((with_bad - with_good) / max(1, with_good, with_bad), with_good / length,
            with_bad / length, float(np.log(length)))


def fit_curve(points: np.ndarray, labels: np.ndarray, share: float) -> tuple:
    """Logistic weights by Newton's method, weighted so that a ``share`` of labels is 1."""
    centre, scale = points.mean(0), points.std(0) + 1e-9
    inputs = np.c_[np.ones(len(points)), (points - centre) / scale]
    worth = np.where(labels == 1, share / max(labels.mean(), 1e-9),
                     (1 - share) / max(1 - labels.mean(), 1e-9))
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (worth * (guess - labels)) / len(labels) + 1e-3 * weights
        bend = (inputs.T * (worth * guess * (1 - guess))) @ inputs / len(labels)
        weights -= np.linalg.solve(bend + 1e-3 * np.eye(len(weights)), slope)
    return centre, scale, weights


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from ``labels`` (``doc_id, quality``) and their texts.

    At most ``sample`` labelled documents of each class are read to the
    driver, chosen by a hash of their id; which share of labels is good is
    counted over all of them. A document labelled both good and bad teaches
    nothing. Without labels of both kinds every text scores one half.
    """
    marked = (labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
              .filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("quality").alias("_other"))
              .filter("quality = _other").drop("_other"))
    counts = dict(marked.groupBy("quality").count().collect())
    chosen = {row["doc_id"]: row["quality"] for quality in counts for row in (
        marked.filter(F.col("quality") == quality)
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).collect())}
    rows = (docs.filter(F.col("doc_id").isin(list(chosen))).select("doc_id", "text")
            .filter("text != ''").collect() if chosen else [])
    texts: dict[int, list[bytes]] = {0: [], 1: []}
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["text"])):
        texts[chosen[row["doc_id"]]].append(row["text"].encode())
    texts = {quality: list(dict.fromkeys(found)) for quality, found in texts.items()}
    if not (len(texts[0]) > 1 and len(texts[1]) > 1):
        return Model(b"", b"", np.zeros(4), np.ones(4), np.zeros(5), learned=False)
    good, bad = (build_dictionary(texts[quality][::2]) for quality in (1, 0))
    tools = compressor(good), compressor(bad)
    points = [(measures(text, *tools), quality) for quality in (0, 1) for text in texts[quality][1::2]]
    curve = fit_curve(np.array([p for p, _ in points]), np.array([q for _, q in points]),
                      counts[1] / (counts[0] + counts[1]))
    return Model(good, bad, *curve)


def scores(texts: list[str | None], model: Model, tools: tuple) -> list[float]:
    """The probability of each text being good; a null text counts as empty."""
    points = np.array([measures((text or "").encode(), *tools) for text in texts]).reshape(-1, 4)
    inputs = np.c_[np.ones(len(points)), (points - model.centre) / model.scale]
    return (1 / (1 + np.exp(-np.clip(inputs @ model.weights, -30, 30)))).tolist()


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``, from its text alone.

    Null and empty texts get a score like any other; repeated rows are scored
    one by one; an empty table gives an empty result.
    """
    def make():
        tools = compressor(model.good), compressor(model.bad)
        return lambda batch: [batch.column(0), scores(batch.column(1).to_pylist(), model, tools)]

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"),
                    "doc_id long, score double", make)


def keep_good(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """Rows of ``docs`` whose text scores at least ``threshold``, decided where they are read.

    A model that learned nothing can't tell bad text, so all rows stay. A null text is
    judged as an empty one, repeated rows one by one; columns stay as they are, whatever
    their names, and an empty table stays empty.
    """
    if not model.learned:
        return docs

    def run(batches):
        tools = compressor(model.good), compressor(model.bad)
        for batch in batches:
            found = scores(batch.column("text").to_pylist(), model, tools)
            yield batch.filter(pa.array([score >= threshold for score in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
