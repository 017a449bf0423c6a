"""Join lookup tables to DataFrames whose join keys may be skewed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from spanmill.session import get_shuffle_partitions
from spanmill.storage import materialize_with_metric

BROADCAST_LIMIT_KEY = "spark.spanmill.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 10 << 20
_SALTS_PER_SHARE = 4


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with size statistics.

    The table is broadcast if it fits within the session's ``spark.spanmill.maxBroadcastBytes``. Otherwise it uses a
    shuffle join, salting the hot keys when ``spread_by`` is given. Both strategies return the same rows.
    """

    table: DataFrame
    keys: list[str]
    n_rows: int
    n_bytes: int
    n_uses: int

    @classmethod
    def store(
        cls,
        lookup_df: DataFrame,
        keys: Sequence[str],
        *,
        uses: Column | None = None,
        row_bytes: Column | int = 64,
    ) -> Lookup:
        """Materialize ``lookup_df`` and collect its size statistics.

        ``uses`` is the number of rows expected to join to each key, and ``row_bytes`` is the size of a lookup row.
        """
        stats_expr = struct(count("*"), F.sum(lit(row_bytes)), F.sum("lookup_uses"))
        lookup_with_uses = lookup_df.withColumn(
            "lookup_uses", lit(1) if uses is None else uses
        )
        table, stats = materialize_with_metric(lookup_with_uses, stats_expr)
        return cls(table, list(keys), *(total or 0 for total in stats))

    def join(
        self, df: DataFrame, how: str = "inner", spread_by: Sequence[str] = ()
    ) -> DataFrame:
        """Join the lookup table to ``df``, returning the columns of ``df`` in order, then the lookup columns.

        The ``spread_by`` columns are hashed to salt hot keys, so they should vary between rows with the same key.
        """
        lookup_df = self.table.drop("lookup_uses")
        if self.n_bytes <= int(
            df.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_BYTES))
        ):
            joined = df.join(broadcast(lookup_df), self.keys, how)
        elif spread_by:
            joined = self._salted_join(df, lookup_df, how, spread_by)
        else:
            joined = df.join(lookup_df.hint("merge"), self.keys, how)
        return joined.select(
            *map(_quote_identifier, dict.fromkeys([*df.columns, *joined.columns]))
        )

    def _salted_join(
        self, df: DataFrame, lookup_df: DataFrame, how: str, spread_by: Sequence[str]
    ) -> DataFrame:
        # A hot key accounts for over 1/n of all lookups. There are fewer than n of them, so they are safe to broadcast.
        bucket_size = max(
            self.n_uses / (_SALTS_PER_SHARE * get_shuffle_partitions(df.sparkSession)),
            1,
        )
        hot = self.table.filter(col("lookup_uses") > bucket_size)
        hot = broadcast(
            hot.select(
                *self.keys, ceil(col("lookup_uses") / bucket_size).alias("n_salts")
            ).distinct()
        )
        n_salts = coalesce("n_salts", lit(1))
        left = df.join(hot, self.keys, "left").withColumn(
            "salt", pmod(xxhash64(*spread_by), n_salts)
        )
        right = lookup_df.join(hot, self.keys, "left").withColumn(
            "salt", explode(sequence(lit(0), n_salts - 1))
        )
        joined = left.drop("n_salts").join(
            right.drop("n_salts").hint("merge"), [*self.keys, "salt"], how
        )
        return joined.drop("salt")


def _quote_identifier(name: str) -> str:
    return "`{}`".format(name.replace("`", "``"))
