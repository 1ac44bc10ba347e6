"""An adaptive range coder for token ids.

Three predictions are mixed for every id: the id last seen after the two ids
before it, the id last seen after the one before it, and the frequencies of
all ids so far. How far each prediction is trusted follows from how often it
was right at its present confidence.

A block is coded in lanes: stretches of the block that advance together, one id
each per step, and share one model. So numpy codes thousands of ids at once,
and the decoder, which goes through the same steps, learns the same model.
Nothing is carried from one block to the next.
"""

from __future__ import annotations

import numpy as np

LANES = 8192
LEAST_STEPS = 64
# Frequencies of ids, and of the three predictions being right, add up to powers of two.
TOTAL_BITS, ODDS_BITS = np.uint64(19), np.uint64(10)
TOTAL, ODDS = 1 << 19, 1 << 10
# Trust in a prediction after it was wrong, then after it was right, by the trust before.
TRUST = np.array([0, 0, 1, 2, 1, 2, 3, 3], np.int8)
REFRESH = 16
PAIR_SLOTS = 1 << 18
WORD = np.uint64(32)
LOW = np.uint64(0xFFFFFFFF)


class _Model:
    """The mixed predictions and their adaptation, alike for coder and decoder."""

    def __init__(self, vocabulary: int, lanes: int) -> None:
        self.vocabulary = vocabulary
        self.counts, self.recent = np.zeros(vocabulary, np.int64), []
        self.next_one, self.sure_one = np.zeros(vocabulary, np.int64), np.zeros(vocabulary, np.int8)
        self.next_two, self.sure_two = np.zeros(PAIR_SLOTS, np.int64), np.zeros(PAIR_SLOTS, np.int8)
        self.events = np.tile(np.array([2.0, 1.0, 5.0]), (16, 1))
        self.last = self.before = np.zeros(lanes, np.int64)
        self.step = 0
        self.refresh()

    def refresh(self) -> None:
        if self.recent:
            self.counts += np.bincount(np.concatenate(self.recent), minlength=self.vocabulary)
            self.recent = []
        share = (TOTAL - self.vocabulary) / max(1.0, self.counts.sum())
        frequency = 1 + (self.counts * share).astype(np.int64)
        self.edges = np.concatenate([[0], np.cumsum(frequency)]).astype(np.uint64)
        self.of_value = np.repeat(np.arange(self.vocabulary, dtype=np.int32), frequency)

    def predict(self, n: int) -> None:
        """Predictions for the next id of the first ``n`` lanes."""
        last = self.last[:n]
        self.slot = (self.before[:n] * 40503 + last * 9973) & (PAIR_SLOTS - 1)
        self.two, self.one = self.next_two[self.slot], self.next_one[last]
        self.trust_two, self.trust_one = self.sure_two[self.slot], self.sure_one[last]
        self.state = self.trust_two * 4 + self.trust_one
        self.odds = np.zeros((16, 4), np.uint64)
        self.odds[:, 3] = ODDS
        share = np.cumsum(self.events[:, :2], axis=1) / self.events.sum(axis=1, keepdims=True)
        self.odds[:, 1:3] = share * (ODDS - 3) + [1, 2]

    def learn(self, ids: np.ndarray, event: np.ndarray, rest: np.ndarray) -> None:
        """Adapt to the ids that came, ``rest`` being the places of those that neither prediction named."""
        last = self.last[: len(ids)]
        self.events += np.bincount(self.state * 3 + event, minlength=48).reshape(16, 3)
        self.recent.append(ids[rest])
        for table, sure, at, guess, trust in (
            (self.next_two, self.sure_two, self.slot, self.two, self.trust_two),
            (self.next_one, self.sure_one, last, self.one, self.trust_one),
        ):
            # Where a trusted guess was wrong it stays; where it was right it is the id.
            table[at] = np.where(trust > 0, guess, ids)
            sure[at] = TRUST[trust + 4 * (guess == ids)]
        self.before, self.last = last, ids
        self.step += 1
        if self.step <= REFRESH or self.step % REFRESH == 0:
            self.refresh()


def _shape(n: int) -> tuple[int, int]:
    """Steps and lanes for ``n`` ids; lanes that end one step early come last."""
    lanes = max(1, min(LANES, n // LEAST_STEPS))
    return -(-n // lanes), lanes


def _lane_lengths(n: int) -> np.ndarray:
    steps, lanes = _shape(n)
    return np.where(np.arange(lanes) < n - (steps - 1) * lanes, steps, steps - 1)


def encode(ids: np.ndarray, vocabulary: int) -> bytes:
    """The ids of one block, each below ``vocabulary``, as bytes."""
    if not len(ids):
        return b""
    lengths = _lane_lengths(len(ids))
    lanes, starts, ids = len(lengths), np.cumsum(lengths) - lengths, ids.astype(np.int64)
    model = _Model(vocabulary, lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 0xFFFFFFFFFFFFFFFF, np.uint64)
    owners, words = [], []
    for step in range(int(lengths[0])):
        n = lanes if step < lengths[-1] else int((lengths > step).sum())
        now = ids[starts[:n] + step]
        model.predict(n)
        event = np.where(now == model.two, 0, np.where(now == model.one, 1, 2))
        base, width = low[:n], span[:n]
        unit = width >> ODDS_BITS
        begin = model.odds[model.state, event]
        base += unit * begin
        width = unit * (model.odds[model.state, event + 1] - begin)
        rest = np.flatnonzero(event == 2)
        unit, begin = width[rest] >> TOTAL_BITS, model.edges[now[rest]]
        base[rest] += unit * begin
        width[rest] = unit * (model.edges[now[rest] + 1] - begin)
        full = np.flatnonzero(width <= LOW)
        at, left = base[full], width[full]
        left = np.where((at ^ (at + left)) > LOW, (~at + np.uint64(1)) & LOW, left)
        owners.append(full)
        words.append((at >> WORD).astype("<u4"))
        base[full], width[full] = at << WORD, left << WORD
        span[:n] = width
        model.learn(now, event, rest)
    every = np.arange(lanes)
    owner = np.concatenate([*owners, every, every])
    word = np.concatenate([*words, (low >> WORD).astype("<u4"), (low & LOW).astype("<u4")])
    sizes = np.bincount(owner, minlength=lanes).astype("<u4")
    return sizes.tobytes() + word[np.argsort(owner, kind="stable")].tobytes()


def decode(data: bytes, n_ids: int, vocabulary: int) -> np.ndarray:
    """The ids that ``encode`` was given."""
    if not n_ids:
        return np.zeros(0, "<u4")
    lengths = _lane_lengths(n_ids)
    lanes, starts = len(lengths), np.cumsum(lengths) - lengths
    sizes = np.frombuffer(data, "<u4", lanes).astype(np.int64)
    words = np.frombuffer(data, "<u4", offset=4 * lanes).astype(np.uint64)
    at = np.cumsum(sizes) - sizes
    code = (words[at] << WORD) | words[at + 1]
    at += 2
    model, out = _Model(vocabulary, lanes), np.zeros(n_ids, np.int64)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 0xFFFFFFFFFFFFFFFF, np.uint64)
    for step in range(int(lengths[0])):
        n = lanes if step < lengths[-1] else int((lengths > step).sum())
        model.predict(n)
        base, width, value = low[:n], span[:n], code[:n]
        unit, odds = width >> ODDS_BITS, model.odds[model.state]
        place = value - base
        event = (place >= unit * odds[:, 1]).astype(np.int64) + (place >= unit * odds[:, 2])
        begin = model.odds[model.state, event]
        base += unit * begin
        width = unit * (model.odds[model.state, event + 1] - begin)
        now = np.where(event == 0, model.two, model.one)
        rest = np.flatnonzero(event == 2)
        unit = width[rest] >> TOTAL_BITS
        found = model.of_value[((value[rest] - base[rest]) // unit).astype(np.int64)].astype(np.int64)
        now[rest], begin = found, model.edges[found]
        base[rest] += unit * begin
        width[rest] = unit * (model.edges[found + 1] - begin)
        full = np.flatnonzero(width <= LOW)
        bottom, left = base[full], width[full]
        left = np.where((bottom ^ (bottom + left)) > LOW, (~bottom + np.uint64(1)) & LOW, left)
        base[full], width[full] = bottom << WORD, left << WORD
        value[full] = (value[full] << WORD) | words[at[full]]
        at[full] += 1
        span[:n] = width
        out[starts[:n] + step] = now
        model.learn(now, event, rest)
    return out.astype("<u4")
