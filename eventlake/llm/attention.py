"""A small causal self-attention network over classes of subword ids, in numpy.

An id's probability is that of its class after the classes before it, times the
id's share of its class. Frequent ids are classes of their own; the others are
grouped by the ids they occur next to, which brings those of one language or
one place in a word together.

Classes with like neighbours form a section. The network first tells the section, then the
class inside it, so a step works out 2 * 16 values instead of 256.
"""

from __future__ import annotations

import math

import numpy as np

CLASSES = 256
SECTION = 16  # classes in a section, and sections
GROUPED = 160  # classes of more than one id
WIDTH = 32
CONTEXT = 32  # ids that a window holds
FRESH = 24  # of these, ids that no window before has scored
BATCH = 128
NEIGHBOURS = 64
BESIDE = 2 * NEIGHBOURS + 2  # the frequent ids and all others, before and after an id
AT_ONCE = 128  # windows scored together, so that their scores stay in the processor's cache


def windows(classes: np.ndarray, fresh: int = FRESH) -> np.ndarray:
    """Windows in which every id of one document is among the last ``fresh`` ones once.

    A row holds the inputs (the class before each id, ``CLASSES`` ahead of the
    text) and, one place further, the targets; -1 fills the last row.
    """
    count = -(-len(classes) // fresh)
    line = np.concatenate([np.full(CONTEXT - fresh + 1, CLASSES), classes,
                           np.full(count * fresh - len(classes), -1)]).astype(np.int16)
    return np.lib.stride_tricks.sliding_window_view(line, CONTEXT + 1)[::fresh]


def neighbour_columns(counts: np.ndarray) -> np.ndarray:
    """Each id's column as a neighbour: one for each of the most frequent, one for the others."""
    columns = np.full(len(counts), NEIGHBOURS)
    columns[np.argsort(-counts, kind="stable")[:NEIGHBOURS]] = np.arange(NEIGHBOURS)
    return columns


def neighbours(ids: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Places in a flat table of ids by ``BESIDE`` columns, one for each neighbour of each id."""
    return np.concatenate([ids[1:] * BESIDE + columns[ids[:-1]],
                           ids[:-1] * BESIDE + NEIGHBOURS + 1 + columns[ids[1:]]])


def group_ids(beside: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A class for each id, from all ids' ``counts`` and how often each neighbour is ``beside`` them."""
    order = np.argsort(-counts, kind="stable")
    single = CLASSES - GROUPED
    classes = np.zeros(len(counts), np.int64)
    classes[order[:single]] = np.arange(single)
    rest = order[single:]
    usual = (beside.sum(0, dtype=np.float64) / max(1.0, beside.sum(dtype=np.float64))).astype(np.float32)
    points = np.sqrt((beside[rest] + 5 * usual) / (beside[rest].sum(1, keepdims=True) + 5))
    weight = (counts[rest] + 1e-3).astype(np.float32)
    random = np.random.default_rng(0)
    centres = points[random.choice(len(rest), GROUPED, replace=False, p=weight / weight.sum(
        dtype=np.float64))]
    for _ in range(12):
        nearest = (2 * points @ centres.T - (centres ** 2).sum(1)).argmax(1)
        for group in np.unique(nearest):
            own = nearest == group
            centres[group] = np.average(points[own], axis=0, weights=weight[own])
    classes[rest] = single + nearest
    return in_sections(classes, beside, usual)


def in_sections(classes: np.ndarray, beside: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """The same classes, numbered so that those with like neighbours follow each other."""
    profiles = np.zeros((CLASSES, beside.shape[1]), np.float64)
    np.add.at(profiles, classes, beside)
    profiles = np.sqrt((profiles + 5 * usual) / (profiles.sum(1, keepdims=True) + 5))
    profiles -= profiles.mean(0)
    main = np.linalg.svd(profiles, full_matrices=False)[0]
    # Cut into 4 parts by the main direction, and each into 4 sections by the next one.
    part = np.argsort(np.argsort(main[:, 0], kind="stable")) // (CLASSES // 4)
    number = np.empty(CLASSES, np.int64)
    number[np.lexsort((main[:, 1], part))] = np.arange(CLASSES)
    return number[classes]


ONES = np.ones((CONTEXT, 1), np.float32)
NUMBERS = np.arange(SECTION, dtype=np.int16)[:, None]


class Room:
    """Arrays that are used again at every step, since fresh memory costs more than the work on it."""

    def __init__(self) -> None:
        self.held: dict[str, np.ndarray] = {}

    def __call__(self, name: str, *shape: int) -> np.ndarray:
        size = math.prod(shape)
        if name not in self.held or len(self.held[name]) < size:
            self.held[name] = np.empty(size, np.float32)
        return self.held[name][:size].reshape(shape)

    def take(self, name: str, table: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The rows of ``table`` at ``places``, all of which exist."""
        return table.take(places, axis=0, out=self(name, *places.shape, table.shape[1]), mode="clip")

    def products(self, name: str, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Inner products of the rows of both, window by window; faster with ``right`` turned first."""
        turned = self("turned", len(right), WIDTH, CONTEXT)
        turned[:] = right.transpose(0, 2, 1)
        return np.matmul(left, turned, out=self(name, *left.shape[:2], CONTEXT))


def exponents(values: np.ndarray) -> np.ndarray:
    """Exponentials in place; scores stay small, so no row's greatest is taken off first."""
    np.clip(values, -60, 60, out=values)
    return np.exp(values, out=values)


def sums_by_class(classes: np.ndarray, values: np.ndarray, room: Room) -> np.ndarray:
    """Sum of the rows of ``values`` for each class, a section at a time."""
    order = np.argsort(classes, kind="stable")
    own = classes[order]
    bounds = np.searchsorted(own, np.arange(0, CLASSES + SECTION + 1, SECTION))
    sums = np.zeros((CLASSES + SECTION, values.shape[1]), np.float32)
    for n, (start, stop) in enumerate(zip(bounds[:-1], bounds[1:])):
        chosen = NUMBERS == own[start:stop] - n * SECTION
        np.matmul(chosen.astype(np.float32), room.take("of section", values, order[start:stop]),
                  out=sums[n * SECTION:(n + 1) * SECTION])
    return sums[:CLASSES + 1]


class Network:
    """One attention head and one hidden layer; ``weights`` may come from ``flat()``.

    ``mix`` turns a class and its place into what it asks, adds, answers to and passes on:
    four vectors side by side. Classes and places are few, so they are turned once each.
    """

    SHAPES = {"embed": (CLASSES + 1, WIDTH), "place": (CONTEXT, WIDTH), "mix": (WIDTH, 4 * WIDTH),
              "section": (WIDTH, SECTION), "section_bias": (SECTION,),
              "inside": (SECTION, WIDTH, SECTION), "inside_bias": (SECTION, SECTION)}
    PAST = np.tril(np.ones((CONTEXT, CONTEXT), np.float32))

    def __init__(self, weights: np.ndarray | None = None, shares: np.ndarray | None = None):
        random = np.random.default_rng(0)
        self.w = {}
        at = 0
        for name, shape in self.SHAPES.items():
            size = int(np.prod(shape))
            if weights is None:
                values = random.standard_normal(shape) / np.sqrt(shape[0])
            else:
                values = weights[at:at + size].reshape(shape)
            self.w[name] = values.astype(np.float32)
            at += size
        if weights is None:
            self.w["embed"] *= 2.5
            self.w["mix"][:, :WIDTH] *= WIDTH ** -0.5
            self.w["section"] *= 0.1
            self.w["inside"] *= 0.1
            shares = np.maximum(shares, 1e-12).reshape(SECTION, SECTION)
            self.w["section_bias"] = np.log(shares.sum(1)).astype(np.float32)
            self.w["inside_bias"] = np.log(shares / shares.sum(1, keepdims=True)).astype(np.float32)
        self.mean = {name: np.zeros_like(v) for name, v in self.w.items()}
        self.square = {name: np.zeros_like(v) for name, v in self.w.items()}
        self.steps = 0
        self.room = Room()

    def flat(self) -> np.ndarray:
        return np.concatenate([self.w[name].ravel() for name in self.SHAPES])

    def turned(self) -> tuple[np.ndarray, np.ndarray]:
        """What each class and each place asks, adds, answers to and passes on: four tables of each."""
        return tuple(np.ascontiguousarray((self.w[name] @ self.w["mix"]).reshape(-1, 4, WIDTH).swapaxes(0, 1))
                     for name in ("embed", "place"))

    def hidden(self, turned: tuple, inputs: np.ndarray, fresh: int = CONTEXT) -> tuple:
        """The hidden layer at the last ``fresh`` places of each window, and what led to it."""
        room, last = self.room, np.ascontiguousarray(inputs[:, -fresh:])
        ask, layer, answer, passed = (
            room.take(name, by_class, chosen) for name, by_class, chosen in zip(
                ("ask", "layer", "answer", "passed"), turned[0], (last, last, inputs, inputs)))
        for values, by_place in zip((ask, layer, answer, passed), turned[1]):
            values += by_place[-values.shape[1]:]
        attention = room.products("attention", ask, answer)
        exponents(attention)
        attention *= self.PAST[-fresh:]
        attention /= (attention.reshape(-1, CONTEXT) @ ONES).reshape(*last.shape, 1)
        layer += np.matmul(attention, passed, out=room("attended", *layer.shape))
        return np.tanh(layer, out=layer), attention, ask, answer, passed

    def choices(self) -> tuple[np.ndarray, np.ndarray]:
        """For each section, the weights and biases that score all sections and then its own classes."""
        w = self.w
        return (np.concatenate([np.broadcast_to(w["section"], w["inside"].shape), w["inside"]], 2),
                np.concatenate([np.broadcast_to(w["section_bias"], w["inside_bias"].shape), w["inside_bias"]], 1))

    def outputs(self, choices: tuple, hidden: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Scores of the sections, and beside them of the classes in each row's own section.

        Rows are ordered by their target's section; ``bounds`` says where each one begins.
        """
        scores = self.room("scores", len(hidden), 2 * SECTION)
        for weights, bias, start, stop in zip(*choices, bounds[:-1], bounds[1:]):
            own = np.matmul(hidden[start:stop], weights, out=scores[start:stop])
            own += bias
        return scores.reshape(-1, SECTION)

    def train(self, rows: np.ndarray, rate: float) -> None:
        """One Adam step on windows; places without a target don't count."""
        w, room = self.w, self.room
        inputs, targets = np.maximum(rows[:, :-1], 0), rows[:, 1:].ravel()
        layer, attention, ask, answer, passed = self.hidden(self.turned(), inputs.astype(np.intp))
        real, bounds = by_section(targets)
        hidden = room.take("hidden", layer.reshape(-1, WIDTH), real)
        choices = self.choices()
        shares = exponents(self.outputs(choices, hidden, bounds))
        count = np.float32(max(1, len(real)))
        shares /= (shares @ ONES[:SECTION]) * count
        shares.reshape(-1)[wanted_places(targets[real])] -= 1 / count
        shares = shares.reshape(-1, 2 * SECTION)
        to_choices = np.zeros_like(choices[0])
        to_bias = np.zeros_like(choices[1])
        back = room("back", *hidden.shape)
        for n, (start, stop) in enumerate(zip(bounds[:-1], bounds[1:])):
            own = shares[start:stop]
            np.matmul(hidden[start:stop].T, own, out=to_choices[n])
            own.sum(0, out=to_bias[n])
            np.matmul(own, choices[0][n].T, out=back[start:stop])
        slope = {"section": to_choices[..., :SECTION].sum(0), "section_bias": to_bias[:, :SECTION].sum(0),
                 "inside": to_choices[..., SECTION:], "inside_bias": to_bias[:, SECTION:]}
        hidden *= hidden
        np.subtract(1, hidden, out=hidden)
        back *= hidden
        inner = room("inner", *layer.shape)
        inner.fill(0)
        inner.reshape(-1, WIDTH)[real] = back
        to_score = room.products("to score", inner, passed)
        to_score -= np.einsum("bij,bij->bi", to_score, attention)[..., None]
        to_score *= attention
        change = room("change", *inputs.shape, 4 * WIDTH)
        np.matmul(to_score, answer, out=change[..., :WIDTH])
        change[..., WIDTH:2 * WIDTH] = inner
        np.matmul(to_score.transpose(0, 2, 1), ask, out=change[..., 2 * WIDTH:3 * WIDTH])
        np.matmul(attention.transpose(0, 2, 1), inner, out=change[..., 3 * WIDTH:])
        to_class = sums_by_class(inputs.ravel(), change.reshape(-1, 4 * WIDTH), room)
        to_place = change.sum(0)
        slope["embed"], slope["place"] = to_class @ w["mix"].T, to_place @ w["mix"].T
        slope["mix"] = w["embed"].T @ to_class + w["place"].T @ to_place
        self.steps += 1
        for name, value in slope.items():
            self.mean[name] += 0.1 * (value - self.mean[name])
            self.square[name] += 0.01 * (value * value - self.square[name])
            w[name] = (w[name] - rate * (self.mean[name] / (1 - 0.9 ** self.steps)) / (
                np.sqrt(self.square[name] / (1 - 0.99 ** self.steps)) + 1e-8)).astype(np.float32)

    def fit(self, rows: np.ndarray, steps: int, rate: float) -> None:
        """Train on ``steps`` batches of ``rows``, with a falling learning rate."""
        random = np.random.default_rng(len(rows))
        for step in range(steps if len(rows) else 0):
            self.train(rows[random.integers(0, len(rows), BATCH)], rate * (1 - 0.9 * step / steps))

    def read(self, rows: np.ndarray, rate: float) -> None:
        """Train once on every row, in mixed order; the rate falls with the steps made so far."""
        mixed = np.random.default_rng(self.steps).permutation(len(rows))
        for part in np.array_split(mixed, -(-len(rows) // BATCH)) if len(rows) else []:
            self.train(rows[part], rate / (1 + self.steps / 100) ** 0.5)

    def log_probabilities(self, rows: np.ndarray) -> np.ndarray:
        """The natural log probability of each fresh target; 0 where there is none."""
        found = np.zeros((len(rows), FRESH), np.float32)
        turned, choices = self.turned(), self.choices()
        for at in range(0, len(rows), AT_ONCE):
            part = rows[at:at + AT_ONCE]
            layer = self.hidden(turned, np.maximum(part[:, :-1], 0).astype(np.intp), FRESH)[0]
            targets = part[:, -FRESH:].ravel()
            real, bounds = by_section(targets)
            scores = self.outputs(choices, self.room.take("hidden", layer.reshape(-1, WIDTH), real), bounds)
            np.clip(scores, -60, 60, out=scores)
            own = scores.reshape(-1)[wanted_places(targets[real])]
            own -= np.log(np.exp(scores, out=scores) @ ONES[:SECTION]).reshape(-1, 2)
            found[at:at + AT_ONCE].reshape(-1)[real] = own.sum(1)
        return found


def wanted_places(targets: np.ndarray) -> np.ndarray:
    """Where each target's section and its class inside stand in a flat table of ``outputs``."""
    places = np.arange(0, 2 * SECTION * len(targets), SECTION).reshape(-1, 2)
    places[:, 0] += targets // SECTION
    places[:, 1] += targets % SECTION
    return places


def by_section(targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places with a class as target, ordered by its section, and where each section begins."""
    section = np.where((targets >= 0) & (targets < CLASSES), targets // SECTION, SECTION).astype(np.uint8)
    order = np.argsort(section, kind="stable")
    bounds = np.searchsorted(section[order], np.arange(SECTION + 1))
    return order[:bounds[-1]], bounds
