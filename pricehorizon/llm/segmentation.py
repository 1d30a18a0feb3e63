"""Sample distinct SentencePiece segmentations of a text, and decode piece ids back to text.

Adding Gumbel noise to every segmentation's log-probability and keeping the top k is sampling without
replacement. The noise is sampled top-down (Maddison et al., 2014; Kool et al., 2019): a set of
segmentations gets the maximum perturbed score of its members, a Gumbel variable located at the set's total
log-probability. That score is an exact heuristic, so A* search pops just one set per sample.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricehorizon.llm.arrays import iter_chunks, list_column, lengths_to_offsets
from pricehorizon.llm.documents import to_utf8_bytes
from pricehorizon.llm.piece_lattice import Lattice, Vocabulary

_SAMPLE_TYPE = "struct<ids: array<int>, log_prob: double, log_inclusion: double>"


def sample_segmentations(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    samples: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, up to ``samples`` distinct ``segmentations`` of its full text, and ``round_trip``.

    Each segmentation has its piece ``ids``, its ``log_prob`` given the text, and ``log_inclusion``,
    its log inclusion probability. Weighting samples by probability divided by inclusion probability gives
    unbiased estimates of means. ``round_trip`` is true if every segmentation decodes to the original text.

    Sampling depends only on ``seed``, the id and the text, so reruns and duplicate rows give the same result,
    including tie-breaks between equally likely segmentations. A null id is hashed into the seed like any other.
    A text with fewer than ``samples`` segmentations returns all of them, each with inclusion probability 1;
    a null or empty text has a single empty segmentation. Memory use is linear in the longest text.
    Other columns are not read, and empty input produces an empty result.
    """
    doc_id = F.col(id_col).cast("long")
    key = F.xxhash64(F.lit(seed), doc_id)
    rows = documents.select(
        doc_id.alias("id"), key.alias("key"), to_utf8_bytes(text_col).alias("text")
    )
    encode = partial(_encode, vocabulary=vocabulary, samples=samples)
    sampled = rows.mapInArrow(
        encode, f"id long, segmentations array<{_SAMPLE_TYPE}>, round_trip boolean"
    )
    return sampled.withColumnRenamed("id", id_col)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text. Control pieces are skipped, and null input returns null."""

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return pc.if_else(id_lists.is_valid(), vocabulary.decode(id_lists), None)

    return F.make_valid_utf8(decode_ids(ids).cast("string"))


@dataclass(order=True)
class _Branch:
    """The paths starting with ``prefix`` whose next edge is not ``banned``; ``cost`` is their negated best score."""

    cost: float
    prefix: np.ndarray = field(compare=False)
    banned: tuple[int, ...] = field(compare=False)


class _AStarSearch:
    """Gumbel-perturbed A* search state for one text. The caller completes each path between search steps."""

    def __init__(self, lattice: Lattice, key: int, samples: int):
        self.lattice, self.samples = lattice, samples
        self.random = np.random.default_rng(key % 2**64)
        self.agenda = [_Branch(-self.random.gumbel(), np.empty(0, np.intp), ())]
        self.paths: list[np.ndarray] = []
        self.log_probs: list[float] = []

    def best_prefix(self) -> np.ndarray:
        """Return the prefix of the best remaining path. Conditioning on it being best does not bias its suffix."""
        if not self.agenda:
            return self.paths[0]
        branch = self.agenda[0]
        if not branch.banned:
            return branch.prefix
        edges = self._alternatives(branch.banned)
        sampled_edge = edges[
            np.argmax(
                self.lattice.log_prob[edges] + self.random.gumbel(size=len(edges))
            )
        ]
        return np.append(branch.prefix, sampled_edge)

    def take(self, path: np.ndarray) -> None:
        """Record the best branch's path and partition the branch's other paths by the step at which they diverge."""
        if not self.agenda:
            return
        branch = heapq.heappop(self.agenda)
        depth = len(branch.prefix)
        edge_log_probs = self.lattice.log_prob.take(path)
        self.paths.append(path)
        self.log_probs.append(edge_log_probs.sum())
        with np.errstate(divide="ignore"):
            diverge_probs = -np.expm1(edge_log_probs[depth:])
            if branch.banned:
                diverge_probs[0] = np.exp(
                    self.lattice.log_prob[
                        self._alternatives((*branch.banned, path[depth]))
                    ]
                ).sum()
            noise = self.random.standard_exponential(len(diverge_probs))
            scores = (edge_log_probs.cumsum() - edge_log_probs)[depth:] + np.log(
                diverge_probs / noise
            )
        # Push only enough branches for the remaining samples, plus one for the inclusion threshold.
        for _ in range(
            min(self.samples + 1 - len(self.paths), np.count_nonzero(diverge_probs))
        ):
            step = int(scores.argmax())
            banned = (path[depth + step], *(branch.banned if step == 0 else ()))
            child_cost = np.logaddexp(branch.cost, -scores[step])
            heapq.heappush(
                self.agenda, _Branch(child_cost, path[: depth + step], banned)
            )
            scores[step] = -np.inf

    def log_inclusions(self) -> list[float]:
        """Return the log-probability that each path's perturbed score exceeds the best unsampled score."""
        if not self.agenda:
            return [0.0] * len(self.paths)
        margins = (log_prob + self.agenda[0].cost for log_prob in self.log_probs)
        return [
            (
                margin
                if margin < -40
                else math.log(-math.expm1(-math.exp(min(margin, 40))))
            )
            for margin in margins
        ]

    def _alternatives(self, banned: tuple[int, ...]) -> list[int]:
        return [edge for edge in self.lattice.siblings(banned[0]) if edge not in banned]


def _encode(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, samples: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts = [b" " + text if text else text for text in chunk["text"].to_pylist()]
        lattice = Lattice(vocabulary, texts)
        searches = [
            _AStarSearch(lattice, key, samples) for key in chunk["key"].to_pylist()
        ]
        for _ in range(samples):
            prefixes = [search.best_prefix() for search in searches]
            uniforms = np.concatenate(
                [
                    search.random.random(len(text))
                    for search, text in zip(searches, texts)
                ]
            )
            for search, path in zip(searches, lattice.complete(prefixes, uniforms)):
                search.take(path)

        counts = [len(search.paths) for search in searches]
        offsets = lengths_to_offsets(counts).astype(np.int32)
        sample_cols = {
            "ids": list_column(
                [
                    lattice.piece.take(path)
                    for search in searches
                    for path in search.paths
                ]
            ),
            "log_prob": pa.array(
                [value for search in searches for value in search.log_probs]
            ),
            "log_inclusion": pa.array(
                [value for search in searches for value in search.log_inclusions()]
            ),
        }
        originals = chunk["text"].take(np.repeat(np.arange(len(texts)), counts))
        matches_original = pc.equal(
            vocabulary.decode(sample_cols["ids"]), originals
        ).to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "segmentations": pa.ListArray.from_arrays(
                    offsets, pa.record_batch(sample_cols).to_struct_array()
                ),
                "round_trip": np.logical_and.reduceat(matches_original, offsets[:-1]),
            }
        )
