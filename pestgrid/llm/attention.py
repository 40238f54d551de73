"""A small causal self-attention model over subword ids, in numpy.

Counts of single subwords, pairs and triples over the whole training corpus each give
the next subword a probability. One attention head reads the window before it: it finds
earlier places that look alike, offers what followed there as a fourth opinion, and
weighs the four against each other. Probabilities of all subwords sum to one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WIDTH = 16
#: Subwords per window, and how many of them are scored: the others are context from the window before.
CONTEXT = 32
STRIDE = 24
NEW = slice(CONTEXT - STRIDE, None)
#: Taken off every count and left to shorter contexts; that of the single subwords goes to all alike.
DISCOUNT = 0.8
#: Places whose counts are looked up at a time, few enough for a processor's cache.
AT_ONCE = 16_384
#: Bits of a subword id in the key of a pair or triple.
ID_BITS = 16


class Places:
    """Places of 64-bit keys in a table. Of keys that share a place the last one stays."""

    def __init__(self, keys: np.ndarray) -> None:
        self.shift = np.uint64(64 - max(4, int(4 * len(keys)).bit_length()))
        self.keys = np.full(1 << (64 - int(self.shift)), -1, dtype=np.int64)
        self.keys[self._hash(keys)] = keys

    def _hash(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of every key, and whether it is there."""
        at = self._hash(keys)
        return at, self.keys[at] == keys


def context(ids: np.ndarray, first: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """The subwords two and one before each id; ``start`` stands before a text. ``first`` are the places where texts begin."""
    one = np.append(start, ids)[:-1]
    one[first] = start
    two = np.append(start, one)[:-1]
    two[first] = start
    return two, one


class Counts:
    """Next-subword probabilities from corpus counts of single subwords, pairs and triples.

    Pairs and triples come as keys and counts. Those left out, and the discounts of the
    others, leave their share to the shorter context. Only keys and counts are pickled: the
    tables made of them take several times the room, on the disk of every machine that gets a copy."""

    def __init__(self, single: np.ndarray, texts: int, pairs: tuple[np.ndarray, np.ndarray], triples: tuple[np.ndarray, np.ndarray]) -> None:
        self.made_of = single, texts, pairs, triples
        self.start = len(single)  # the id that stands before a text
        self.single = np.append(single, texts).astype(np.float64)
        self.texts = texts
        self.total = float(single.sum())
        self.given = float(np.maximum(single - DISCOUNT, 0).sum())
        self.pairs, self.pair_n = self._table(*pairs)
        self.triples, self.triple_n = self._table(*triples)
        # What each context gives to the pairs and triples in the tables.
        there = np.flatnonzero(self.pair_n)
        self.pair_given = np.bincount(self.pairs.keys[there] >> ID_BITS, self.pair_n[there] - DISCOUNT, minlength=len(self.single))
        there = np.flatnonzero(self.triple_n)
        at, found = self.pairs.find(self.triples.keys[there] >> ID_BITS)
        self.triple_given = np.bincount(at[found], self.triple_n[there[found]] - DISCOUNT, minlength=len(self.pair_n))
        same = (self.triples.keys[there] >> ID_BITS) == self._twice_start
        self.start_given = float((self.triple_n[there[same]] - DISCOUNT).sum())

    def __reduce__(self) -> tuple:
        return Counts, self.made_of

    @property
    def _twice_start(self) -> int:
        return (self.start << ID_BITS) | self.start

    @staticmethod
    def _table(keys: np.ndarray, counts: np.ndarray) -> tuple[Places, np.ndarray]:
        order = np.argsort(counts, kind="stable")  # the most frequent keep their places
        places = Places(keys[order])
        n = np.zeros(len(places.keys))
        at, found = places.find(keys)
        n[at[found]] = counts[found]
        return places, n

    def opinions(self, ids: np.ndarray, first: np.ndarray, own: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each id by one, two and three subwords, and how often its context was seen (log).

        ``own`` is 1 for texts that are themselves counted: each id is then judged without its own count."""
        two, one = context(ids, first, self.start)
        begins = np.zeros(len(ids), dtype=bool)
        begins[first] = True
        out, logs, before = np.empty((len(ids), 3), dtype=np.float32), np.empty(len(ids), dtype=np.float32), (0.0, 0.0)
        for i in range(0, len(ids), AT_ONCE):
            part = slice(i, i + AT_ONCE)
            last, pair_key = one[part], (one[part] << ID_BITS) | ids[part]
            single = _blend(self.single[ids[part]], self.total, self.given, 1 / self.start, own)
            at, found = self.pairs.find(pair_key)
            count, given = self.pair_n[at] * found, self.triple_given[at] * found
            pair = _blend(count, self.single[last], self.pair_given[last], single, own)
            # The context of a triple is the pair that ends one id earlier.
            seen, inner = np.append(before[0], count[:-1]), np.append(before[1], given[:-1])
            before = count[-1], given[-1]
            seen[begins[part]], inner[begins[part]] = self.texts, self.start_given
            at, found = self.triples.find((two[part] << 2 * ID_BITS) | pair_key)
            triple = _blend(self.triple_n[at] * found, seen, inner, pair, own)
            out[part, 0], out[part, 1], out[part, 2], logs[part] = single, pair, triple, np.log1p(seen)
        return out, logs


def _blend(count: np.ndarray, seen: np.ndarray | float, given: np.ndarray | float, shorter: np.ndarray | float, own: int) -> np.ndarray:
    before, count = np.maximum(count - DISCOUNT, 0), np.maximum(count - own - DISCOUNT, 0)
    seen = seen - own
    given = np.minimum(given - before + count, seen)  # where a text was cut, its last runs were not counted
    return np.where(seen > 0, (count + (seen - given) * shorter) / np.maximum(seen, 1), shorter)


@dataclass
class Windows:
    """Overlapping windows over texts; every id is new in exactly one of them."""

    text: np.ndarray  # of each window
    before: np.ndarray  # the id before each place
    target: np.ndarray  # the id at each place, -1 outside the text
    opinions: np.ndarray  # of the new places
    seen: np.ndarray

    def __getitem__(self, own: slice | np.ndarray) -> Windows:
        return Windows(self.text[own], self.before[own], self.target[own], self.opinions[own], self.seen[own])


def windows(counts: Counts, ids: np.ndarray, lengths: np.ndarray, own: int = 0) -> Windows:
    """Windows over texts whose ids lie end to end."""
    first = np.cumsum(lengths) - lengths
    opinions, seen = counts.opinions(ids, first[lengths > 0], own)
    # 32 bits are enough for places within a part of the texts, and for ids.
    ids, first, number = ids.astype(np.int32), first.astype(np.int32), -(-lengths // STRIDE)
    text = np.repeat(np.arange(len(lengths)), number)
    begin = (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)) * STRIDE + STRIDE - CONTEXT
    at = begin.astype(np.int32)[:, None] + np.arange(CONTEXT, dtype=np.int32)
    inside = (at >= 0) & (at < lengths[text][:, None])
    place = np.where(inside, first[text][:, None] + at, 0)
    before = np.where(inside & (at > 0), ids[place - 1], np.int32(counts.start))
    return Windows(text, before, np.where(inside, ids[place], np.int32(-1)), opinions[place[:, NEW]], seen[place[:, NEW]])


def start_weights(ids: int, seed: int = 0) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    same = np.eye(WIDTH, dtype=np.float32)
    return {"embed": rng.normal(0, 1, (ids, WIDTH)).astype(np.float32), "place": np.zeros((CONTEXT, WIDTH), dtype=np.float32),
            "query": same.copy(), "key": same.copy(), "value": 0.1 * same, "gate": np.zeros((WIDTH, 4), dtype=np.float32),
            "trust": np.zeros(4, dtype=np.float32), "bias": np.array([-3, -1, 1, -2], dtype=np.float32)}


_EARLIER = np.tri(CONTEXT, k=-1, dtype=bool)[NEW]
_VISIBLE = np.tri(CONTEXT, dtype=np.float32)[NEW]
_MASK = (_VISIBLE - 1) * np.float32(1e9)
#: The exponential of a score within this stays in the range of 32-bit floats.
_SAFE = 80
_TINY = np.float32(1e-20)


def _attention(scores: np.ndarray) -> np.ndarray:
    """Softmax of each row over the places that it may see, in place."""
    if max(scores.max(), -scores.min()) > _SAFE:
        scores += _MASK
        scores -= scores.max(axis=-1, keepdims=True)
    np.exp(scores, out=scores)
    scores *= _VISIBLE
    scores /= (scores @ np.ones(CONTEXT, dtype=scores.dtype))[..., None]
    return scores


def _itself(a: np.ndarray) -> np.ndarray:
    """A view of what each new place has for itself."""
    return np.einsum("wii->wi", a[:, :, NEW])


def _outside(batch: Windows) -> tuple[np.ndarray, np.ndarray]:
    """The windows that reach beyond their text, and 1 for each place where they do."""
    outside = batch.target < 0
    edge = np.flatnonzero(outside.any(axis=1))
    return edge, outside[edge].astype(np.float32)


def attend(w: dict[str, np.ndarray], batch: Windows) -> tuple[np.ndarray, ...]:
    """The attention head over a batch of windows; the last array holds the probabilities of the new ids.

    ``opinions`` and ``gate`` have a row for each opinion, over the new ids of all windows end to end."""
    x = np.take(w["embed"], batch.before, axis=0) + w["place"]
    new = x[:, NEW]
    q, k, v = new @ (w["query"] / np.float32(np.sqrt(WIDTH))), x @ w["key"], x @ w["value"]
    a = _attention(q @ np.ascontiguousarray(k.transpose(0, 2, 1)))
    # What followed an earlier place is copied; attention to the place itself or to none falls to the triples.
    target = batch.target.astype(np.uint16)  # ids have ID_BITS bits
    same = np.flatnonzero((target[:, None] == target[:, NEW, None]) & _EARLIER)
    copied = np.bincount(same // CONTEXT, a.ravel()[same], minlength=a.size // CONTEXT)
    other, (edge, outside) = _itself(a).copy(), _outside(batch)
    other[edge] += (a[edge] @ outside[..., None])[..., 0]
    known = batch.opinions.reshape(-1, 3).T
    opinions = np.concatenate([known, (copied + known[2] * other.ravel())[None].astype(known.dtype)])
    mixed = (a @ v + new).reshape(-1, WIDTH)
    gate = w["gate"].T @ mixed.T + w["trust"][:, None] * batch.seen.ravel() + w["bias"][:, None]
    gate = np.exp(gate - gate.max(axis=0))
    gate /= gate.sum(axis=0)
    return x, q, k, v, a, same, opinions, mixed, gate, (gate * opinions).sum(axis=0).reshape(-1, STRIDE)


def gradients(w: dict[str, np.ndarray], batch: Windows) -> tuple[float, dict[str, np.ndarray]]:
    """Mean loss of the new ids of a batch of windows, and its gradient."""
    x, q, k, v, a, same, opinions, mixed, gate, p = attend(w, batch)
    p, inside = p.ravel(), batch.target[:, NEW].ravel() >= 0
    number, share = max(1, int(inside.sum())), inside.astype(p.dtype)
    loss = -(np.log(p) * share).sum() / number
    flat = lambda y: y.reshape(-1, y.shape[-1])
    d_gate = gate * (1 - opinions / p) * share
    g = {"gate": mixed.T @ d_gate.T, "bias": d_gate.sum(axis=1), "trust": d_gate @ batch.seen.ravel()}
    d_mixed = (d_gate.T @ w["gate"].T).reshape(q.shape)
    d_a = d_mixed @ np.ascontiguousarray(v.transpose(0, 2, 1))
    d_copy = gate[3] / p * share
    d_a.ravel()[same] -= d_copy[same // CONTEXT]
    d_triple, (edge, outside) = (d_copy * opinions[2]).reshape(-1, STRIDE), _outside(batch)
    itself = _itself(d_a)
    itself -= d_triple
    d_a[edge] -= d_triple[edge][..., None] * outside[:, None]
    d_a -= np.einsum("wij,wij->wi", d_a, a)[..., None]
    d_a *= a
    d_a += _TINY  # rounds what is far smaller to zero: numbers near the end of the range are slow to multiply
    d_a -= _TINY
    d_q, d_k, d_v = d_a @ k, d_a.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ d_mixed
    scale = np.float32(np.sqrt(WIDTH))
    g["query"], g["key"], g["value"] = flat(x[:, NEW]).T @ flat(d_q) / scale, flat(x).T @ flat(d_k), flat(x).T @ flat(d_v)
    turned = lambda name: np.ascontiguousarray(w[name].T)
    d_x = d_k @ turned("key") + d_v @ turned("value")
    d_x[:, NEW] += d_mixed + d_q @ (turned("query") / scale)
    g["place"] = d_x.sum(axis=0)
    at = batch.before.reshape(-1, 1) * WIDTH + np.arange(WIDTH)
    g["embed"] = np.bincount(at.ravel(), d_x.ravel(), minlength=w["embed"].size).reshape(w["embed"].shape)
    return float(loss), {name: (value / number).astype(w[name].dtype) for name, value in g.items()}


@dataclass
class Model:
    counts: Counts
    weights: dict[str, np.ndarray]

    def score(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural log probability of each text, given the ids of all end to end and their number by text.

        Every id is scored once, with at least ``CONTEXT - STRIDE`` ids of its own text before it where there are so many."""
        out = np.zeros(len(lengths))
        if not len(ids):
            return out
        every = windows(self.counts, ids, lengths)
        for i in range(0, len(every.text), 128):
            batch = every[i:i + 128]
            logs = np.log(attend(self.weights, batch)[-1]) * (batch.target[:, NEW] >= 0)
            out += np.bincount(batch.text, logs.sum(axis=1), minlength=len(out))
        return out


def refine(counts: Counts, w: dict[str, np.ndarray], ids: np.ndarray, lengths: np.ndarray, size: int = 256, rate: float = 0.02) -> int:
    """Improve the weights in place by every window of texts that are part of the counts, each used once, in
    steps of ``size`` windows. Returns the number of windows."""
    every = windows(counts, ids, lengths, own=1)
    order, place = np.random.default_rng(len(ids)).permutation(len(every.text)), np.zeros(len(w["embed"]), dtype=np.int64)
    for i in range(0, len(order), size):
        batch = every[order[i:i + size]]
        # Only the subwords of these windows have a gradient.
        used = np.flatnonzero(np.bincount(batch.before.ravel()))
        place[used] = np.arange(len(used))
        _, g = gradients({**w, "embed": w["embed"][used]}, Windows(batch.text, place[batch.before], batch.target, batch.opinions, batch.seen))
        length = max(1.0, float(np.sqrt(sum((x.astype(np.float64) ** 2).sum() for x in g.values()))))
        step = np.float32(rate * len(batch.text) / size / length)
        w["embed"][used] -= step * g.pop("embed")
        for n in g:
            w[n] -= step * g[n]
    return len(order)


def train(counts: Counts, texts: list[np.ndarray], steps: int = 300, size: int = 64, seed: int = 0) -> Model:
    """Fit the weights on texts that are part of the counts. Without texts the weights stay as drawn."""
    rng, w = np.random.default_rng(seed), start_weights(counts.start + 1, seed)
    ids = np.concatenate([*texts, np.zeros(0, dtype=np.int64)])
    if len(ids):
        every = windows(counts, ids, np.array([len(t) for t in texts]), own=1)
        mean, square = ({n: np.zeros_like(x) for n, x in w.items()} for _ in range(2))
        for step in range(1, steps + 1):
            _, g = gradients(w, every[rng.integers(0, len(every.text), size)])
            rate = 0.02 * (1 - 0.9 * step / steps)
            for n in w:
                mean[n] += 0.1 * (g[n] - mean[n])
                square[n] += 0.01 * (g[n] ** 2 - square[n])
                w[n] -= (rate * mean[n] / (1 - 0.9**step) / (np.sqrt(square[n] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return Model(counts, w)
