"""A linear-chain conditional random field that marks spans in a row of tokens.

Each token is outside any span, begins one, or continues one.  A token's features give
each tag a weight, and so does the tag before it; a span can continue only where one began.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)
BUCKETS = 1 << 15
EPOCHS, AT_ONCE, RATE, PENALTY = 10, 128, 0.3, 1e-3
NEVER = -1e9
#: Which tag may follow which: all but a span that continues where none began.
_ALLOWED = np.array([[0, 0, NEVER], [0, 0, 0], [0, 0, 0]])
_FIRST = np.array([0, 0, NEVER])


class Tagger(NamedTuple):
    features: np.ndarray
    moves: np.ndarray


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return np.squeeze(most, axis) + np.log(np.exp(x - most).sum(axis=axis))


def _slopes(tagger: Tagger, rows: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How much more likely each tag of each token, and each move, is under the model than in `tags`.

    `rows` holds feature buckets by sequence, token and feature.
    """
    score, moves = tagger.features[rows].sum(axis=2), tagger.moves + _ALLOWED
    ahead, back = np.zeros_like(score), np.zeros_like(score)
    ahead[:, 0] = score[:, 0] + _FIRST
    for i in range(1, rows.shape[1]):
        ahead[:, i] = score[:, i] + _log_sum(ahead[:, i - 1, :, None] + moves, 1)
        j = rows.shape[1] - 1 - i
        back[:, j] = _log_sum(moves + (score[:, j + 1] + back[:, j + 1])[:, None, :], 2)
    total = _log_sum(ahead[:, -1], 1)[:, None, None]
    by_tag = np.exp(ahead + back - total) - np.eye(3)[tags]
    pairs = np.exp(ahead[:, :-1, :, None] + moves + (score + back)[:, 1:, None, :] - total[..., None]).sum(axis=(0, 1))
    np.subtract.at(pairs, (tags[:, :-1], tags[:, 1:]), 1)
    return by_tag, pairs


def fit(examples: list[tuple[np.ndarray, np.ndarray]]) -> Tagger:
    """Learn from (features by token, tags) of each sequence; the result does not depend on chance."""
    tagger = Tagger(np.zeros((BUCKETS, 3)), np.zeros((3, 3)))
    seen = Tagger(np.full((BUCKETS, 3), 1e-6), np.full((3, 3), 1e-6))
    by_length: dict[int, list] = {}
    for rows, tags in examples:
        by_length.setdefault(len(tags), []).append((rows, tags))
    groups = [same[i : i + AT_ONCE] for _, same in sorted(by_length.items()) for i in range(0, len(same), AT_ONCE)]
    order = np.random.default_rng(1)
    for _ in range(EPOCHS):
        for g in order.permutation(len(groups)):
            rows, tags = (np.stack(x) for x in zip(*groups[g]))
            by_tag, pairs = _slopes(tagger, rows, tags)
            used, place = np.unique(rows, return_inverse=True)
            slope = np.zeros((len(used), 3))
            np.add.at(slope, place.reshape(rows.shape), by_tag[:, :, None, :])
            slope += PENALTY * len(rows) * tagger.features[used]
            seen.features[used] += slope**2
            tagger.features[used] -= RATE * slope / np.sqrt(seen.features[used])
            seen.moves[:] += pairs**2
            tagger.moves[:] -= RATE * pairs / np.sqrt(seen.moves)
    return tagger


def scores_of(tagger: Tagger, rows: np.ndarray) -> np.ndarray:
    """The weight of each tag for each token, from features by token."""
    total = np.zeros((len(rows), 3))
    for column in rows.T:
        total += tagger.features.take(column, axis=0)
    return total


def decode(tagger: Tagger, rows: np.ndarray) -> list[int]:
    """The likeliest tags of one sequence."""
    return likeliest(tagger, rows, np.arange(len(rows)) == 0).tolist()


def likeliest(tagger: Tagger, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The likeliest tags of sequences laid end to end, by Viterbi's algorithm; `first` marks where each begins.

    The tokens are cut into equal parts that advance side by side.  The best way through each part
    from every tag to every other tells the tags at the cuts; then each part is gone through once more.
    """
    if not len(rows):
        return np.zeros(0, np.int64)
    length = int(np.ceil(np.sqrt(len(rows))))
    parts = -(-len(rows) // length)
    scores, starts = np.zeros((parts * length, 3)), np.ones(parts * length, bool)
    scores[: len(rows)], starts[: len(rows)] = scores_of(tagger, rows), first
    # Parts come last in all arrays, so that each step is a few long operations.
    scores = np.ascontiguousarray(scores.reshape(parts, length, 3).transpose(1, 2, 0))
    starts = np.ascontiguousarray(starts.reshape(parts, length).T)
    usual = np.repeat((tagger.moves + _ALLOWED)[:, :, None], parts, axis=2)

    def moves(i: int) -> np.ndarray:
        return np.where(starts[i], _FIRST[:, None], usual) if starts[i].any() else usual

    through = np.repeat(np.where(np.eye(3), 0, NEVER)[:, :, None], parts, axis=2)
    for i in range(length):
        step = moves(i)
        ways = [through[:, a, None] + step[a] for a in range(3)]
        through = np.maximum(np.maximum(ways[0], ways[1]), ways[2]) + scores[i]
    total, came = through[OUTSIDE, :, 0], []
    for part in through.transpose(2, 0, 1)[1:]:
        ways = total[:, None] + part
        came.append(ways.argmax(axis=0))
        total = ways.max(axis=0)
    cuts = [int(total.argmax())]
    for back in reversed(came):
        cuts.append(int(back[cuts[-1]]))
    cuts = np.array([OUTSIDE, *cuts[::-1]])

    best, backs = np.where(np.eye(3), 0, NEVER)[:, cuts[:-1]], np.zeros((length, 3, parts), np.int8)
    for i in range(length):
        step = moves(i)
        outside, begin, inside = (best[a] + step[a] for a in range(3))
        most = np.maximum(outside, begin)
        backs[i] = np.where(inside > most, INSIDE, begin > outside)
        best = np.maximum(most, inside) + scores[i]
    tags, every = np.zeros((length + 1, parts), np.int64), np.arange(parts)
    tags[length] = cuts[1:]
    for i in range(length - 1, 0, -1):
        tags[i] = backs[i, tags[i + 1], every]
    return tags[1:].T.ravel()[: len(rows)]
