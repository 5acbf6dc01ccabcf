"""A probabilistic suffix tree over integer-encoded symbols (Ron, Singer and Tishby, "The power of amnesia", 1996).

The tree is stored as DataFrames, one level per depth. Level ``k`` holds the frequent sequences made up of a
``k``-symbol context and the next symbol. Those sequences are in turn the candidate contexts for level ``k + 1``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremill.llm.frames import stored
from faremill.operators.joins import skew_join_with_sampling
from faremill.sources.files import staged

NO_CONTEXT = -1
DISCOUNT = 0.75
PARENT_WEIGHT = 5.0


@dataclass(frozen=True)
class Level:
    """One level of the tree: the ``sequences`` of a given length and their retained contexts, the ``states``.

    Columns of ``sequences``: ``key`` is the context id times the vocabulary size plus the last symbol; ``id`` is the
    sequence's own context id, or ``NO_CONTEXT``; ``parent`` is the id of the sequence without its first symbol;
    ``chance`` is the probability of the last symbol given the longest retained suffix of the context; ``weight`` is
    the log10 ratio of that probability to the backoff probability.

    Columns of ``states``: ``key`` is the context's key in the previous level; ``backoff`` is the factor that scales
    the parent's probability for all unlisted symbols. The root level has no states.
    """

    sequences: DataFrame
    states: DataFrame | None = None

    def grown(
        self, sequence_counts: DataFrame, vocab_size: int, min_divergence: float
    ) -> "Level":
        """Build the next level from a stored table of its sequences' ``key``, ``count`` and ``id``.

        A context's counts are discounted and smoothed towards its parent, the context without its oldest symbol.
        The context is retained if its count times its Kullback-Leibler divergence from that parent exceeds
        ``min_divergence`` per probability it adds to the model.
        """
        count, context_count, parent_prob, backoff = map(
            F.col, ("count", "seen", "inherited", "backoff")
        )
        smoothed_prob = (count - DISCOUNT + PARENT_WEIGHT * parent_prob) / (
            context_count + PARENT_WEIGHT
        )
        # Pool all unlisted symbols into a single outcome for the divergence test.
        unlisted_count = context_count - F.sum(count)
        unlisted_parent_prob = F.greatest(1 - F.sum(parent_prob), F.lit(1e-15))
        divergence = F.sum(count * F.log(count / context_count / parent_prob))
        divergence += unlisted_count * F.log(
            F.greatest(unlisted_count, F.lit(1)) / context_count / unlisted_parent_prob
        )
        with staged(self._linked(sequence_counts, vocab_size)) as enriched_df:
            context_stats = enriched_df.groupBy("context_key", "seen").agg(
                (divergence > min_divergence * F.count("*")).alias("retained"),
                (
                    F.greatest(1 - F.sum(smoothed_prob), F.lit(1e-15))
                    / unlisted_parent_prob
                ).alias("backoff"),
            )
            states = stored(
                context_stats.where("retained").select("context_key", "backoff"),
                "states",
            )
            sequences = skew_join_with_sampling(
                enriched_df, states, ["context_key"], spread_by=["key"], how="left"
            ).select(
                "key",
                "count",
                "id",
                "parent",
                F.when(backoff.isNull(), parent_prob)
                .otherwise(smoothed_prob)
                .alias("chance"),
                F.coalesce(
                    F.log10(smoothed_prob / parent_prob / backoff), F.lit(0.0)
                ).alias("weight"),
            )
            return Level(
                stored(sequences, "sequences"),
                states.withColumnRenamed("context_key", "key"),
            )

    def weights(self, next_level: "Level | None") -> DataFrame:
        """Return the sequences, adding to each state's ``weight`` the log10 backoff it applies to the next symbol.

        Summed over all levels, the weights of the sequences in a text give its log10 probability, with each symbol
        conditioned on the longest retained suffix of the preceding symbols.
        """
        if next_level is None:
            return self.sequences
        weight = F.col("weight") + F.coalesce(F.log10("backoff"), F.lit(0.0))
        return (
            self.sequences.join(next_level.states, "key", "left")
            .withColumn("weight", weight)
            .drop("backoff")
        )

    def _linked(self, sequence_counts: DataFrame, vocab_size: int) -> DataFrame:
        """Add each sequence's context count (``seen``), ``parent`` id and parent probability (``inherited``)."""
        contexts = self.sequences.where(F.col("id") != NO_CONTEXT).selectExpr(
            "id AS context", "key AS context_key", "count AS seen", "parent AS shorter"
        )
        suffixes = self.sequences.selectExpr(
            "key AS suffix", "id AS parent", "chance AS inherited"
        )
        df = sequence_counts.withColumn("context", F.expr(f"key div {vocab_size}"))
        df = skew_join_with_sampling(df, contexts, ["context"], spread_by=["key"])
        df = df.withColumn(
            "suffix", F.col("shorter") * vocab_size + F.col("key") % vocab_size
        )
        return skew_join_with_sampling(
            df, suffixes, ["suffix"], spread_by=["key"]
        ).drop("context", "shorter", "suffix")
