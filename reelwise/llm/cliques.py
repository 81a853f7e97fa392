"""Count links within large cliques of near-duplicates without pairwise comparisons.

Vectors within half the threshold angle of a center are all linked to each other. Centers come from a
bounded sample. This is only an optimization: vectors outside every clique are compared as usual.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.llm.vectors import to_matrix, normalize_rows

_SAMPLED_VECTORS = 2_048
_MIN_SAMPLED_MEMBERS = 8

# Safety margin, well above the floating-point error of a cosine similarity.
_MARGIN = 1e-9


@dataclass(frozen=True)
class CliqueCenters:
    """Assigns each vector to the first center in `directions` whose cosine similarity to it exceeds `height`."""

    directions: np.ndarray
    height: float

    @classmethod
    def find(cls, nodes: DataFrame, width: int, cosine: float) -> CliqueCenters:
        """Find the centers of dense neighborhoods in a sample of `nodes` (`digest`, `vector`), densest first."""
        sample_df = (
            nodes.filter(F.size("vector") == width)
            .orderBy("digest")
            .limit(_SAMPLED_VECTORS)
        )
        unit_vectors = normalize_rows(
            to_matrix(sample_df.select("vector").toArrow()["vector"], width)
        )
        adjacency = unit_vectors @ unit_vectors.T >= cosine
        centers = []
        while (sizes := adjacency.sum(axis=1)).max(initial=0) >= _MIN_SAMPLED_MEMBERS:
            members = np.flatnonzero(adjacency[sizes.argmax()])
            centers.append(unit_vectors[members].sum(axis=0))
            adjacency[members] = adjacency[:, members] = False
        return cls(
            normalize_rows(np.reshape(centers, (-1, width))),
            math.sqrt((1 + cosine) / 2) + _MARGIN,
        )

    def clique_of(self, unit_vectors: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return each vector's clique ID, or null. Vectors with fewer dimensions than the centers get null."""
        is_member = (unit_vectors @ self.directions.T > self.height) & (
            lengths == unit_vectors.shape[1]
        )[:, None]
        first_match = np.column_stack(
            [is_member, np.ones(len(unit_vectors), bool)]
        ).argmax(axis=1)
        return pa.array(
            first_match, pa.int32(), mask=first_match == len(self.directions)
        )


def count_clique_links(nodes: DataFrame) -> DataFrame:
    """Return the intra-clique `links` and clique `root` of each member in `nodes` (`node`, `copies`, `clique`)."""
    members = nodes.dropna(subset="clique")
    # Safe to broadcast: the sample size bounds the number of cliques.
    cliques = F.broadcast(
        members.groupBy("clique").agg(
            F.sum("copies").alias("rows"), F.min("node").alias("root")
        )
    )
    return members.join(cliques, "clique").selectExpr(
        "node", "rows - copies AS links", "root"
    )
