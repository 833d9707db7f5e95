"""Chosen-path trees for grouping similar sets into small candidate nodes.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). For each
branch, a node uses its hash to sample a few sketch positions, then assigns every document to the
child keyed by its MinHash tokens at those positions. The number of positions is chosen so that a
pair at the similarity threshold collides on about half of the branches, while less similar pairs
are quickly separated.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from tallyhouse.llm.shingles import SKETCH_TOKENS, TOKEN_BYTES
from tallyhouse.operators.skew import prepare_for_skew_join
from tallyhouse.sources.scratch import materialize_and_clean_shuffles

# Branches per node at each depth. There are few deep nodes, so a third branch is cheap there
# and keeps the collision probability from dropping further.
BRANCHING_FACTORS = (2, 2, 3, 3, 3, 3)
_MAX_TOKENS_PER_BRANCH = 8


@dataclass(frozen=True)
class Forest:
    """A chosen-path forest, with tree count and minimum sketch agreement tuned to a threshold."""

    trees: int
    tokens_per_branch: int
    least_agreement: int

    @classmethod
    def for_recall(cls, similarity: float, recall: float) -> "Forest":
        """Choose parameters that reach the target recall at the given similarity threshold.

        Nearly all of the false-negative budget goes to tree splits and little to the sketch filter,
        because splits only put pairs in large nodes at risk, whereas the filter affects every pair.
        """
        if not (0.75 <= similarity <= 1 and 0 < recall < 1):
            raise ValueError(
                "similarity must lie from 0.75 to 1, and recall between 0 and 1"
            )
        max_miss_rate, n = 1 - recall, SKETCH_TOKENS
        pmf = [
            math.comb(n, k) * similarity**k * (1 - similarity) ** (n - k)
            for k in range(n + 1)
        ]
        min_agreement = next(
            k for k, cdf in enumerate(accumulate(pmf)) if cdf > max_miss_rate / 100
        )
        n_tokens = max(
            t for t in range(1, _MAX_TOKENS_PER_BRANCH + 1) if similarity**t >= 0.5
        )

        def tree_miss_rate(n_matches: int) -> float:
            collision_prob = 1.0
            for n_branches in reversed(BRANCHING_FACTORS):
                collision_prob = (
                    1 - (1 - (n_matches / n) ** n_tokens * collision_prob) ** n_branches
                )
            return 1 - collision_prob

        def forest_miss_rate(n_trees: int) -> float:
            return sum(
                p * (tree_miss_rate(k) ** n_trees if k >= min_agreement else 1)
                for k, p in enumerate(pmf)
            )

        return cls(
            next(
                n_trees
                for n_trees in count(1)
                if forest_miss_rate(n_trees) <= max_miss_rate
            ),
            n_tokens,
            min_agreement,
        )

    def leaves(self, sketches: DataFrame, leaf_size: int) -> DataFrame:
        """Return a ``node``, ``doc_id`` row per member of each leaf with two or more documents.

        ``first`` is the leaf's smallest doc_id. A node is split while it has more than
        ``leaf_size`` documents and at most half of its parent's. If it retains more than half, its
        documents are too similar to separate, so leaf size is unbounded.
        """
        roots = sequence(lit(1).cast("long"), lit(self.trees))
        members = sketches.withColumns({"node": explode(roots), "size": lit(2**62)})
        leaf_dfs = []
        for depth, n_branches in enumerate(BRANCHING_FACTORS, start=1):
            child = explode(array(*map(self._child, range(n_branches))))
            children = members.select("doc_id", "size", child.alias("node"))
            node_stats = children.groupBy("node").agg(
                F.count("*").alias("size"),
                F.min("doc_id").alias("first"),
                F.count("*")
                .between(leaf_size + 1, F.max("size") / 2)
                .alias("branches"),
            )
            multi_doc_nodes = prepare_for_skew_join(node_stats.filter("size > 1"))
            assignments = materialize_and_clean_shuffles(
                children.drop("size").join(multi_doc_nodes, "node")
            )
            if (
                depth == len(BRANCHING_FACTORS)
                or assignments.filter("branches").isEmpty()
            ):
                break
            leaf_dfs.append(assignments.filter("NOT branches"))
            members = assignments.filter("branches").join(sketches, "doc_id")
        return reduce(DataFrame.union, leaf_dfs, assignments).select(
            "node", "doc_id", "first"
        )

    def _child(self, branch: int) -> Column:
        def sample_token(index: int) -> Column:
            position = pmod(
                xxhash64("node", lit(branch), lit(index)), lit(SKETCH_TOKENS)
            )
            return substring(
                "sketch", (position * TOKEN_BYTES + 1).cast("int"), TOKEN_BYTES
            )

        return xxhash64(
            "node", lit(branch), *map(sample_token, range(self.tokens_per_branch))
        )
