"""A SentencePiece vocabulary and the lattice of all segmentations of a batch of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from pricehorizon.llm.arrays import find_runs, lengths_to_offsets
from pricehorizon.llm.documents import vocabulary_path

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARK = "\u2581"
# Any lossy normalisation changes this text.
_NORMALISATION_PROBE = " A\t\ufb01  "

# Pairs of arrays: start positions and the ids of the pieces that match there.
_Matches = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Vocabulary:
    """The bytes and log-probability of each piece, indexed by piece id. Control pieces have no bytes."""

    surfaces: list[bytes]
    log_probs: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a model file, by default the one in the ``TOKENIZER_DIR`` directory.

        The model must have byte fallback and must not normalise text, so that decoding is lossless. Unigram
        scores are already log-probabilities. BPE scores are only ranks and are converted using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(
            path or vocabulary_path(DEFAULT_MODEL)
        )
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        is_lossless = (
            model.normalize(_NORMALISATION_PROBE).replace(_SPACE_MARK, " ")
            == " " + _NORMALISATION_PROBE
        )
        if not is_lossless or not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                "The model must have byte fallback and must not normalise text."
            )
        surfaces = [
            (
                b""
                if model.is_control(i) or model.is_unknown(i)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for i, piece in enumerate(map(model.id_to_piece, range(len(model))))
        ]
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])
        scores = np.array([model.get_score(i) for i in range(len(model))])
        scores[byte_ids] = scores.min()
        if np.all(scores == scores.round()):
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
            scores -= np.logaddexp.reduce(scores)
        return cls(surfaces, scores, np.array(byte_ids))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space added during encoding."""
        piece_bytes = pa.ListArray.from_arrays(
            ids.offsets, self._surface_column.take(ids.values)
        )
        joined = pc.binary_join(piece_bytes, b"")
        return pc.if_else(
            pc.starts_with(joined, " "),
            pc.binary_replace_slice(joined, 0, 1, b""),
            joined,
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each piece in bytes."""
        return pc.binary_length(self._surface_column).to_numpy()

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The transition table indexed by ``state * 256 + byte`` (0 for none), and each state's piece id (or -1)."""
        fallback_ids = set(self.byte_ids.tolist())
        piece_ids = {
            surface: i
            for i, surface in enumerate(self.surfaces)
            if surface and i not in fallback_ids
        }
        prefixes = sorted(
            {surface[:end] for surface in piece_ids for end in range(len(surface) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        transitions = np.zeros(len(states) * 256, np.min_scalar_type(len(states)))
        transitions[
            [states[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        ] = np.arange(1, len(states))
        return transitions, np.array(
            [piece_ids.get(prefix, -1) for prefix in prefixes], np.int32
        )

    @cached_property
    def always_cut(self) -> np.ndarray:
        """A mask of byte pairs at a character boundary that no piece spans, indexed by ``first * 256 + second``."""
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        for first, second in {
            pair for surface in self.surfaces for pair in zip(surface, surface[1:])
        }:
            is_boundary[first, second] = False
        return is_boundary.ravel()

    @cached_property
    def _surface_column(self) -> pa.Array:
        return pa.array(self.surfaces, pa.binary())


class Lattice:
    """The segmentations of a batch of texts, represented as paths with one edge per piece.

    Texts are split into words at boundaries that no piece spans, and identical words share nodes and edges.
    An edge's ``log_prob`` is conditional on its source node and marginalised over all continuations, so the
    sum along a path is the log-probability of that segmentation given its text.
    """

    def __init__(self, vocabulary: Vocabulary, texts: list[bytes]):
        text_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self._text_edges = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        is_boundary[1:-1] = vocabulary.always_cut.take(
            text_bytes[:-1].astype(np.intp) << 8 | text_bytes[1:]
        )
        is_boundary[self._text_edges] = True
        self._cuts = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(self._cuts), pa.py_buffer(text_bytes)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self._cuts) - 1, buffers
        ).dictionary_encode()

        word_lengths = pc.binary_length(words.dictionary).to_numpy()
        word_offsets = lengths_to_offsets(word_lengths)
        self._node_shifts = word_offsets[words.indices.to_numpy()] - self._cuts[:-1]
        remaining = np.repeat(word_offsets[1:], word_lengths) - np.arange(
            word_offsets[-1]
        )
        word_bytes = np.frombuffer(
            words.dictionary.buffers()[2], np.uint8, word_offsets[-1]
        )
        self._link(
            vocabulary, _match_pieces(vocabulary, word_bytes, remaining), remaining
        )

    def siblings(self, edge: int) -> range:
        """Return all edges with the same source node as ``edge``."""
        first = self._first_edge[self._source[edge]]
        return range(first, first + self._degree[self._source[edge]])

    def complete(
        self, prefixes: list[np.ndarray], uniforms: np.ndarray
    ) -> list[np.ndarray]:
        """Sample the rest of each text's path from its prefix, given one uniform random number per text byte."""
        prefix_ends = self._text_edges[:-1] + [
            self._length[prefix].sum() for prefix in prefixes
        ]
        words_per_text = np.diff(np.searchsorted(self._cuts, self._text_edges))
        pos = np.maximum(self._cuts[:-1], prefix_ends.repeat(words_per_text))
        shift = self._node_shifts
        end = self._cuts[1:]
        sampled_edges = np.full(len(uniforms), -1, np.int32)
        while len(active := np.flatnonzero(pos < end)):
            pos = pos.take(active)
            shift = shift.take(active)
            end = end.take(active)
            edges = self._first_edge.take(pos + shift)
            pending = np.arange(len(pos))
            residual = uniforms.take(pos) - self._share.take(edges)
            while len(rejected := np.flatnonzero(residual >= 0)):
                pending = pending.take(rejected)
                edges[pending] = next_edges = edges.take(pending) + 1
                residual = residual.take(rejected) - self._share.take(next_edges)
            sampled_edges[pos] = edges
            pos = pos + self._length.take(edges)
        starts = np.flatnonzero(sampled_edges >= 0)
        suffixes = np.split(
            sampled_edges.take(starts).astype(np.intp),
            np.searchsorted(starts, self._text_edges[1:-1]),
        )
        return [np.concatenate(parts) for parts in zip(prefixes, suffixes)]

    def _link(
        self, vocabulary: Vocabulary, matches: _Matches, remaining: np.ndarray
    ) -> None:
        """Build the edges, ordered by source node distance to the word's end, and normalise them in a backward pass."""
        self._degree = np.bincount(
            np.concatenate([nodes for nodes, _ in matches]), minlength=len(remaining)
        )
        order = np.argsort(
            remaining.astype(np.min_scalar_type(remaining.max(initial=0))),
            kind="stable",
        )
        edge_starts = lengths_to_offsets(self._degree[order])
        self._source = np.repeat(order, self._degree[order])
        # Fill in reverse so that each node's longest piece, which is its most likely, is tried first.
        self._first_edge = np.empty(len(remaining), np.intp)
        self._first_edge[order] = edge_starts[1:]
        self.piece = np.empty(edge_starts[-1], np.int32)
        for nodes, piece_ids in matches:
            self._first_edge[nodes] = slots = self._first_edge.take(nodes) - 1
            self.piece[slots] = piece_ids
        self._length, self.log_prob = vocabulary.lengths.take(
            self.piece
        ), vocabulary.log_probs.take(self.piece)

        log_beta = np.zeros(len(remaining) + 1)
        for start, count in zip(*find_runs(remaining[order])):
            edges = slice(edge_starts[start], edge_starts[start + count])
            sources = self._source[edges]
            lengths = self._length[edges]
            edge_scores = self.log_prob[edges] + log_beta.take(sources + lengths) * (
                lengths < remaining[order[start]]
            )
            node_scores = np.logaddexp.reduceat(
                edge_scores, edge_starts[start : start + count] - edges.start
            )
            log_beta[order[start : start + count]] = node_scores
            self.log_prob[edges] = edge_scores - log_beta.take(sources)
        self._share = np.exp(self.log_prob)
        self._share[edge_starts[1:] - 1] = np.inf


def _match_pieces(
    vocabulary: Vocabulary, word_bytes: np.ndarray, remaining: np.ndarray
) -> _Matches:
    """Return the positions and ids of matching pieces, shortest first, then byte fallbacks for unmatched positions."""
    transitions, state_to_piece = vocabulary.trie
    matches = []
    unmatched = np.ones(len(word_bytes), bool)
    nodes = np.arange(len(word_bytes))
    states = np.zeros(len(word_bytes), np.intp)
    while len(nodes):
        states = transitions.take(
            states << 8 | word_bytes[len(matches) :].take(nodes)
        ).astype(np.intp)
        piece_ids = state_to_piece.take(states)
        matched = np.flatnonzero(piece_ids >= 0)
        matches.append((nodes.take(matched), piece_ids.take(matched)))
        unmatched[matches[-1][0]] = False
        active = np.flatnonzero((states > 0) & (remaining.take(nodes) > len(matches)))
        nodes = nodes.take(active)
        states = states.take(active)
    return [
        *matches,
        (np.flatnonzero(unmatched), vocabulary.byte_ids[word_bytes[unmatched]]),
    ]
