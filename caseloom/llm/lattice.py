"""Marginal word probabilities, summed over all segmentations into subword pieces."""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import sentencepiece

from caseloom.llm.blocks import slice_by_size
from caseloom.llm.words import concat_texts

# Trie node 0 is the dead state, reached by any byte that does not extend a piece prefix.
ROOT_NODE = 1
WORD_START = "▁"
# Number of word bytes processed in one vectorized chunk.
CHUNK_BYTES = 1 << 17
# Longer words are processed individually, vectorized across segments, with the same result.
LONG_BYTES = 1 << 11
# Merge ranks are converted to probabilities with the Zipf-Mandelbrot law 1 / (rank + RANK_OFFSET).
RANK_OFFSET = 100


def read_piece_scores(model_file: str) -> dict[bytes, float]:
    """Read each piece's natural log-probability from a SentencePiece model.

    The word-start marker is replaced with " ". Unigram scores are already log-probabilities. BPE
    scores are negated merge ranks; single characters, which no merge produces, get the top rank.
    Pieces that cannot occur in a lowercase word are dropped, and any missing single byte is added
    with the probability of the rarest piece.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(piece_id).replace(WORD_START, " "): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    }
    if all(score.is_integer() for score in scores.values()):
        ranks = {
            piece: 0 if len(piece) == 1 else -score for piece, score in scores.items()
        }
        scores = {piece: -np.log(rank + RANK_OFFSET) for piece, rank in ranks.items()}
    encoded = {
        piece.encode(): score for piece, score in scores.items() if " " not in piece[1:]
    }
    usable = {
        piece: score for piece, score in encoded.items() if piece == piece.lower()
    }
    usable = (
        dict.fromkeys((bytes([code]) for code in range(256)), min(usable.values()))
        | usable
    )
    log_total = np.logaddexp.reduce(list(usable.values()))
    return {piece: float(score - log_total) for piece, score in usable.items()}


class Lattice:
    """Byte trie of subword pieces. ``weights`` holds each node's log-probability as a piece."""

    def __init__(self, scores: Mapping[bytes, float]):
        prefixes = {piece[:size] for piece in scores for size in range(len(piece) + 1)}
        nodes = {
            prefix: node_id
            for node_id, prefix in enumerate(sorted(prefixes), ROOT_NODE)
        }
        self.longest = max(map(len, scores))
        self.children = np.zeros((len(nodes) + 1, 256), np.min_scalar_type(len(nodes)))
        self.weights = np.full(len(nodes) + 1, -np.inf)
        for prefix, node in nodes.items():
            self.weights[node] = scores.get(prefix, -np.inf)
            if prefix:
                self.children[nodes[prefix[:-1]], prefix[-1]] = node

    def log_probabilities(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's marginal probability, with its leading space."""
        data, starts, sizes = _encode_space_prefixed(words)
        result = np.empty(len(words))
        for chunk in _chunk_longest_first(sizes):
            for _, _, forward in self._forward(data, starts[chunk], sizes[chunk]):
                result[chunk[: len(forward)]] = forward
        for word_idx in np.flatnonzero(sizes > LONG_BYTES):
            result[word_idx] = self._sums_along(
                data[starts[word_idx] :][: sizes[word_idx]]
            )[-1]
        return result

    def expected_uses(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the expected piece count for each trie node, weighting words by ``counts``."""
        data, starts, sizes = _encode_space_prefixed(words)
        piece_counts = np.zeros(len(self.weights))
        for idx in np.flatnonzero(sizes > LONG_BYTES):
            piece_counts += counts[idx] * self._uses_along(
                data[starts[idx] :][: sizes[idx]]
            )
        for chunk in _chunk_longest_first(sizes):
            steps = list(self._forward(data, starts[chunk], sizes[chunk]))
            # Propagate each word's count backward from its last byte. At each position, split it
            # among the pieces ending there in proportion to their share of the forward probability.
            mass = [counts[chunk[: len(forward)]] * 1.0 for _, _, forward in steps]
            for current_mass, next_mass in zip(mass, mass[1:]):
                current_mass[: len(next_mass)] = 0
            for position, (nodes, path_scores, forward) in reversed(
                list(enumerate(steps))
            ):
                step_counts = np.exp(path_scores - forward) * mass[position]
                np.add.at(piece_counts, nodes.ravel(), step_counts.ravel())
                for size, row in enumerate(step_counts[:position], 1):
                    mass[position - size][: len(row)] += row
        return piece_counts

    def _forward(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run the forward algorithm one byte at a time over the words that have not yet ended.

        Each step yields the node of the piece ending at this byte and the log-probability of all
        paths ending with that piece, both indexed by piece length and word, followed by the
        log-sum-exp of those paths for each word.
        """
        active_counts = np.searchsorted(-sizes, -np.arange(sizes[0]))
        root = np.full(len(starts), ROOT_NODE)
        forward = np.zeros(len(starts))
        nodes = np.empty((0, len(starts)), np.int64)
        history = np.empty((0, len(starts)))
        for position, n_active in enumerate(active_counts.tolist()):
            parents = np.concatenate([root[None, :n_active], nodes[:, :n_active]])
            nodes = self.children.take(
                parents * 256 + data[starts[:n_active] + position]
            )
            depth = np.flatnonzero(nodes.any(axis=1))[-1] + 1
            nodes = nodes[:depth].astype(np.int64)
            history = np.concatenate(
                [forward[None, :n_active], history[: depth - 1, :n_active]]
            )
            path_scores = history + self.weights[nodes]
            max_score = path_scores.max(axis=0)
            forward = max_score + np.log(np.exp(path_scores - max_score).sum(axis=0))
            yield nodes, path_scores, forward

    def _pieces_from(self, word: np.ndarray, begin: int, end: int) -> np.ndarray:
        """Return substring trie nodes by length and start in ``[begin, end)``, or 0 if no match."""
        levels = []
        nodes = np.full(end - begin, ROOT_NODE)
        while len(next_bytes := word[begin + len(levels) :][: end - begin]):
            nodes = self.children[nodes[: len(next_bytes)], next_bytes]
            if not nodes.any():
                break
            levels.append(np.pad(nodes, (0, end - begin - len(nodes))))
        return np.stack(levels)

    def _sums_along(self, word: np.ndarray, backward: bool = False) -> np.ndarray:
        """Return the marginal log-probability of each prefix (suffix if ``backward``) by length."""
        sums = np.full(self.longest + 1 + len(word), -np.inf)
        sums[self.longest] = 0
        for begin in range(0, len(word), CHUNK_BYTES):
            end = min(begin + CHUNK_BYTES, len(word))
            if backward:
                nodes = self._pieces_from(word, len(word) - end, len(word) - begin)[
                    :, ::-1
                ]
            else:
                by_start = self._pieces_from(word, max(begin - self.longest, 0), end)
                by_end = [
                    np.pad(row, (size, 0))[: len(row)]
                    for size, row in enumerate(by_start)
                ]
                nodes = np.stack(by_end)[:, begin - end :]
            pos = self.longest + 1 + begin
            sums[pos : pos + end - begin] = _extend_forward_sums(
                sums[:pos], self.weights[nodes]
            )
        return sums[self.longest :]

    def _uses_along(self, word: np.ndarray) -> np.ndarray:
        """Return the expected piece counts for one word using the forward-backward algorithm."""
        forward = self._sums_along(word)
        backward = self._sums_along(word, backward=True)[::-1]
        piece_counts = np.zeros(len(self.weights))
        for begin in range(0, len(word), CHUNK_BYTES):
            nodes = self._pieces_from(word, begin, min(begin + CHUNK_BYTES, len(word)))
            levels, starts = np.nonzero(nodes)
            nodes = nodes[levels, starts]
            starts = starts + begin
            path_scores = (
                forward[starts] + self.weights[nodes] + backward[starts + levels + 1]
            )
            piece_counts += np.bincount(
                nodes, np.exp(path_scores - forward[-1]), len(piece_counts)
            )
        return piece_counts


def _extend_forward_sums(before: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Extend the forward sums in ``before``, given piece ``weights`` by length and end position.

    The bytes are split into segments, and a path enters a segment from one of the last few
    positions before it. Each entry point gets a vector lane, computed as if paths started there,
    and all lanes advance in parallel. Each segment's lanes are then weighted by the actual forward
    sums at their entry points.
    """
    depth, size = weights.shape
    n_steps = max(math.isqrt(size), depth)
    padded = np.pad(weights, [(0, 0), (0, -size % n_steps)], constant_values=-np.inf)
    by_step = np.ascontiguousarray(
        padded.reshape(depth, -1, n_steps).transpose(2, 0, 1)
    )
    entry_mask = np.zeros(by_step.shape[1:], bool)
    for step in range(depth):
        entry_mask[: depth - step] |= np.isfinite(by_step[step, step:])
    segments, lookback = np.nonzero(entry_mask.T)

    lanes = np.full((depth + n_steps, len(lookback)), -np.inf)
    lanes[depth - 1 - lookback, np.arange(len(lookback))] = 0
    for step, scores in enumerate(by_step):
        lanes[depth + step] = _log_sum_exp(
            lanes[step : step + depth][::-1] + scores[:, segments]
        )

    sums = np.append(before[-depth:], padded[0])
    for segment, start in enumerate(range(depth, len(sums), n_steps)):
        lane_slice = slice(*np.searchsorted(segments, [segment, segment + 1]))
        entry_sums = sums[start - 1 - lookback[lane_slice], None]
        sums[start : start + n_steps] = _log_sum_exp(
            lanes[depth:, lane_slice].T + entry_sums
        )
    return sums[depth : depth + size]


def _log_sum_exp(terms: np.ndarray) -> np.ndarray:
    max_term = np.maximum(terms.max(axis=0), np.finfo(np.float64).min)
    with np.errstate(divide="ignore"):
        return max_term + np.log(np.exp(terms - max_term).sum(axis=0))


def _encode_space_prefixed(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a byte buffer of the space-prefixed words, with each word's offset and size."""
    data, offsets = concat_texts(words)
    prefixed = np.frombuffer(b" " + data.replace(b"\n", b" "), np.uint8)
    return prefixed, offsets[:-1], np.diff(offsets)


def _chunk_longest_first(sizes: np.ndarray) -> Iterator[np.ndarray]:
    order = np.argsort(-sizes, kind="stable")[(sizes > LONG_BYTES).sum() :]
    return (order[chunk] for chunk in slice_by_size(sizes[order], CHUNK_BYTES))
