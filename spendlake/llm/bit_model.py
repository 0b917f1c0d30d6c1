"""A context-mixing model of words, bit by bit, in numpy.

A text is read as its words, A-Z lower-cased, each closed by a blank, and a line
end after the last one. Each character is a path of yes/no decisions through a
code tree that is short for common characters. Every decision is predicted from
several contexts (the last two, three or four characters of the text, over word
borders too); each looks up its counts in a table under a hash of the context and the place in the
tree. The predictions are log odds, added up with weights that a gate chooses by
the place in the word.

Code tree, tables and first weights come from the characters of all training
texts, each with its context and how often it occurs. The tables grow with the
number of different ones. Every text starts from the first weights and refines
them by a gradient step after each ``BLOCK_WORDS`` of its words.

While a text is read, a second predictor offers the words that this text had
before; how far it is trusted follows how often it was right so far.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

LEAST_TABLE_BITS = 21
SLOTS_PER_CHARACTER = 8
ORDERS = (2, 3, 4)
CONTEXTS = len(ORDERS)
GATES = 6
SCALE = 16.0
BLOCK_WORDS = 256
RATE = 0.5
END = b""
_ODD = np.uint64(0x9E3779B97F4A7C15)
_PART = 1 << 16  # decisions computed at once


@dataclass(frozen=True)
class CodeTree:
    """The decisions of all byte values one after another: per byte where its
    decisions start and how many there are, per decision its place in the
    tree (hashed to 64 bits) and its answer."""

    starts: np.ndarray
    lengths: np.ndarray
    places: np.ndarray
    answers: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> CodeTree:
        """The tree with the fewest decisions for bytes of these counts."""
        heap = [(int(n) + 1, i, (i,)) for i, n in enumerate(counts)]
        heapq.heapify(heap)
        paths: list[list[tuple[int, int]]] = [[] for _ in counts]
        node = 0
        while len(heap) > 1:
            (n, i, left), (m, j, right) = heapq.heappop(heap), heapq.heappop(heap)
            for answer, side in enumerate((left, right)):
                for symbol in side:
                    paths[symbol].append((node, answer))
            node += 1
            heapq.heappush(heap, (n + m, min(i, j), left + right))
        lengths = np.array([len(p) for p in paths])
        steps = [step for path in paths for step in reversed(path)]
        nodes = np.array([s[0] for s in steps], np.uint64)
        return cls(
            np.cumsum(lengths) - lengths, lengths, _scrambled(nodes), np.array([s[1] for s in steps], np.int32)
        )


def _scrambled(values: np.ndarray) -> np.ndarray:
    values = (values + np.uint64(1)) * _ODD
    values ^= values >> np.uint64(29)
    return values * np.uint64(0xBF58476D1CE4E5B9)


def characters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each character of consecutive words, made of its gate, the four
    characters before it in the text and itself; and where each word starts.
    ``END`` is the end of a text."""
    data, sizes = _spelled(words)
    begins = np.r_[0, 1 + np.flatnonzero(sizes[:-1] == 1)]
    return _numbered(data, sizes, begins), np.cumsum(sizes) - sizes


def _spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The characters of the words, and how many each has."""
    data = np.frombuffer(b" ".join([*words, b""]), np.uint8).copy()
    closed = np.flatnonzero(data == 32)
    sizes = np.diff(closed, prepend=-1)
    data[closed[sizes == 1]] = 10
    return data, sizes


def _numbered(data: np.ndarray, sizes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Numbers of the characters of words with these sizes. Nothing is known of what
    stands before the words ``begins``."""
    firsts = np.cumsum(sizes) - sizes
    depth = np.arange(len(data)) - np.repeat(firsts, sizes)
    wide = data.astype(np.int64) + 1
    codes = wide | np.minimum(depth, GATES - 1) << 45
    for back in range(1, ORDERS[-1] + 1):
        codes[back:] |= wide[:-back] << 9 * back
    for place in range(ORDERS[-1]):
        early = firsts[begins] + place
        codes[early[early < len(data)]] &= (1 << 9 * (place + 1)) - 1 | 7 << 45
    return codes


@dataclass(frozen=True)
class Decisions:
    """All decisions of some characters: table slots per context, gates,
    answers, and where each character starts."""

    slots: np.ndarray
    gates: np.ndarray
    answers: np.ndarray
    starts: np.ndarray


def decisions(codes: np.ndarray, tree: CodeTree, table_bits: int) -> Decisions:
    """The decisions that spell the characters."""
    data = (codes & 511) - 1
    lengths = tree.lengths[data]
    starts = np.cumsum(lengths) - lengths
    steps = np.repeat(tree.starts[data] - starts, lengths)
    steps += np.arange(len(steps))
    shift = np.uint64(64 - table_bits)
    places = (tree.places >> shift).astype(np.int32)[steps]
    slots = np.empty((CONTEXTS, len(steps)), np.int32)
    for i, order in enumerate(ORDERS):
        context = (codes >> 9 & (1 << 9 * order) - 1).astype(np.uint64) + np.uint64(i << 60)
        np.bitwise_xor(np.repeat((_scrambled(context) >> shift).astype(np.int32), lengths), places, out=slots[i])
    return Decisions(slots, np.repeat((codes >> 45).astype(np.uint8), lengths), tree.answers[steps], starts)


def log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Table entries from counts: log odds of answer 1, times ``SCALE``."""
    return np.clip(np.rint(np.log((ones + 0.4) / (zeros + 0.4)) * SCALE), -127, 127).astype(np.int8)


@dataclass(frozen=True)
class Model:
    """Code tree, log odds per context and slot, and the first weights."""

    tree: CodeTree
    tables: np.ndarray
    weights: np.ndarray

    @classmethod
    def train(cls, codes: np.ndarray, times: np.ndarray) -> Model:
        """The model of different characters that occur ``times`` times each."""
        tree = CodeTree.from_counts(np.bincount((codes & 511) - 1, times, minlength=256))
        bits = max(LEAST_TABLE_BITS, int(SLOTS_PER_CHARACTER * len(codes)).bit_length())
        found = decisions(codes, tree, bits)
        often = np.repeat(times, np.diff(found.starts, append=len(found.answers))).astype(float)
        tables = np.empty((CONTEXTS, 1 << bits), np.int8)
        inputs = np.empty(found.slots.shape, np.int8)
        for i, slots in enumerate(found.slots):
            zeros, ones = (
                np.bincount(slots[found.answers == k], often[found.answers == k], minlength=1 << bits) for k in (0, 1)
            )
            tables[i] = log_odds(zeros, ones)
            # To fit the weights, a decision is predicted without one of its own occurrences.
            inputs[i] = log_odds(zeros[slots] - (found.answers == 0), ones[slots] - (found.answers == 1))
        return cls(tree, tables, _fit_weights(inputs, found.gates, found.answers, often))

    def inputs(self, codes: np.ndarray) -> Inputs:
        found = decisions(codes, self.tree, int(self.tables.shape[1]).bit_length() - 1)
        signs = (2 * found.answers - 1).astype(np.int8)
        values = np.stack([table[slots] * signs for table, slots in zip(self.tables, found.slots)])
        return Inputs(values, found.gates, found.starts, np.diff(found.starts, append=len(signs)))


def _fit_weights(inputs: np.ndarray, gates: np.ndarray, answers: np.ndarray, often: np.ndarray) -> np.ndarray:
    """Mixing weights per gate for decisions that occur ``often`` times each."""
    weights = np.full((GATES, CONTEXTS), 1 / CONTEXTS)
    for gate in range(GATES):
        here = np.flatnonzero(gates == gate)
        for _ in range(30 if len(here) else 0):
            slope, bend = 1 / CONTEXTS - weights[gate], np.eye(CONTEXTS)
            for low in range(0, len(here), _PART):
                part = here[low : low + _PART]
                x, n = inputs[:, part] / SCALE, often[part]
                p = 1 / (1 + np.exp(-np.clip(weights[gate] @ x, -30, 30)))
                slope = slope + x @ (n * (answers[part] - p))
                bend = bend + (x * (n * p * (1 - p))) @ x.T
            change = np.linalg.solve(bend, slope)
            weights[gate] += change
            if np.abs(change).max() < 1e-4:
                break
    return weights.astype(np.float32)


@dataclass(frozen=True)
class Inputs:
    """Log odds of the right answers of some characters' decisions, per
    context, with gates, and each character's first decision and number."""

    values: np.ndarray
    gates: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def judge(self, chosen: np.ndarray, weights: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of each chosen character under the weights
        of its owner, and its slope by the weights of its gate."""
        flat = np.ascontiguousarray(weights.reshape(-1, CONTEXTS).T) / np.float32(SCALE)
        result, slopes = np.empty(len(chosen), np.float32), np.empty((CONTEXTS, len(chosen)), np.float32)
        lengths = self.lengths[chosen]
        ends = np.cumsum(lengths)
        cuts = np.searchsorted(ends, np.arange(_PART, (ends[-1] if len(ends) else 0) + _PART, _PART), "right")
        bounds = np.unique(np.r_[0, cuts, len(chosen)])
        for low, high in zip(bounds, bounds[1:]):
            some, size = chosen[low:high], lengths[low:high]
            firsts = np.cumsum(size) - size
            steps = np.repeat(self.starts[some] - firsts, size)
            steps += np.arange(len(steps))
            rows = np.repeat(owners[low:high] * GATES + self.gates[self.starts[some]], size)
            x = [v[steps].astype(np.float32) for v in self.values]
            mixed = sum(w[rows] * v for w, v in zip(flat, x))
            odds = np.exp(np.minimum(-mixed, np.float32(80)))
            whole = odds + np.float32(1)
            result[low:high] = -np.add.reduceat(np.log(whole), firsts)
            wrong = odds / whole
            for i, v in enumerate(x):
                slopes[i, low:high] = np.add.reduceat(wrong * v, firsts) / np.float32(SCALE)
        return result, slopes


def spell(texts: list[np.ndarray], words: list[bytes], model: Model) -> list[np.ndarray]:
    """Natural log probability of each word of each text, spelled out. Texts
    are given as numbers of ``words``. Each text refines its own weights."""
    data, sizes = _spelled(words)
    firsts = np.cumsum(sizes) - sizes
    results = [np.empty(len(text)) for text in texts]
    going = [i for i, text in enumerate(texts) if len(text)]
    weights = np.repeat(model.weights[None], len(going), axis=0)
    low = 0
    while going:
        # Two words before a block hold the characters that its first ones follow.
        lead = min(low, 2)
        blocks = [texts[i][low - lead : low + BLOCK_WORDS] for i in going]
        counts = np.array([len(b) for b in blocks])
        begins = np.cumsum(counts) - counts
        read = np.concatenate(blocks)
        size = sizes[read]
        starts = np.cumsum(size) - size
        codes = _numbered(data[np.repeat(firsts[read] - starts, size) + np.arange(size.sum())], size, begins)
        new = np.ones(len(read), bool)
        for k in range(lead):
            new[begins + k] = False
        codes, size, counts = codes[np.repeat(new, size)], size[new], counts - lead
        owner = np.repeat(np.repeat(np.arange(len(going)), counts), size)

        distinct, places = np.unique(codes, return_inverse=True)
        inputs = model.inputs(distinct)
        pairs = owner * len(distinct) + places
        if low:
            pairs, places = np.unique(pairs, return_inverse=True)
            owner, at = np.divmod(pairs, len(distinct))
            found, slope = inputs.judge(at, weights, owner)
        else:
            # All texts have the same weights in their first block.
            found, slope = inputs.judge(np.arange(len(distinct)), weights[:1], np.zeros(len(distinct), np.int64))
        spelled = np.add.reduceat(found[places].astype(float), np.cumsum(size) - size)
        for i, part in zip(going, np.split(spelled, np.cumsum(counts)[:-1])):
            results[i][low : low + BLOCK_WORDS] = part

        stay = np.array([len(texts[i]) > low + BLOCK_WORDS for i in going])
        if not low:
            pairs = np.sort(pairs[stay[owner]])
            owner, at = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(distinct))
            slope = slope[:, at]
        # One step up the mean slope of the block's different characters in context.
        rows = owner * GATES + (distinct >> 45)[at]
        count = np.bincount(rows, inputs.lengths[at], minlength=len(going) * GATES) + 100.0
        step = np.stack([np.bincount(rows, s, minlength=len(count)) / count for s in slope], axis=1)
        weights = (weights + np.float32(RATE) * step.reshape(weights.shape).astype(np.float32))[stay]
        going = [i for i, more in zip(going, stay) if more]
        low += BLOCK_WORDS
    return results


def read_text(words: np.ndarray, spelled: np.ndarray, end: float) -> tuple[np.ndarray, np.ndarray]:
    """Natural log probability of each word of a text and of its end, and of
    each not being offered as a repeated word. The text is given as word numbers,
    with the log probability of each as a new word, and that of the text's end."""
    count = len(words)
    order = np.argsort(words, kind="stable")
    ordered = words[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]][:count]
    first = np.maximum.accumulate(np.where(new, np.arange(count), 0))
    before = np.empty(count)
    before[order] = np.arange(count) - first  # earlier occurrences of the same word
    seen = np.arange(count + 1)
    repeats = np.r_[0, np.cumsum(before > 0)]
    trust = np.where(seen > 0, (repeats + 0.5) / (seen + 2.0), 0.0)
    with np.errstate(divide="ignore"):
        again = np.log(trust[:-1] * before / np.maximum(seen[:-1], 1))
    new_text = np.log1p(-trust)
    return np.r_[np.logaddexp(again, new_text[:-1] + spelled), new_text[-1] + end], new_text
