"""Build trade bars from a tick stream with late-arriving and duplicate ticks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.operators.bars import (
    finalize_trade_bars,
    merge_trade_bars,
    build_partial_trade_bars,
    assign_trade_intervals,
)
from barloom.schemas import TICKS_SCHEMA
from barloom.sources.tables import PartitionedTable
from barloom.streaming.base import LandingStream
from barloom.workspace import checkpoint

_SEEN_TICKS_SCHEMA = "tick_id bigint, tick_time timestamp_ntz"
_TICK_STRUCT = "struct<time: timestamp_ntz, id: bigint, price: double>"
_BARS_SCHEMA = (
    f"con_id bigint, bar_start timestamp_ntz, first_tick {_TICK_STRUCT}, last_tick {_TICK_STRUCT}, high_px double, low_px double, "
    "n_ticks bigint, volume bigint"
)


def _hour_key(time_col: str) -> Column:
    """Return the hour of a wall-clock timestamp as a numeric yyyyMMddHH partition key."""
    return F.expr(
        f"((year({time_col}) * 100L + month({time_col})) * 100 + day({time_col})) * 100 + hour({time_col})"
    )


class TradeBarsStream(LandingStream):
    """A stream that upserts each batch's new trades into a table with one bar per contract and interval.

    A tick must update its bar no matter how late it arrives, so no watermark could evict streaming state, which would
    grow without bound. Ticks are deduplicated against a table of seen IDs instead. Both tables are partitioned by hour,
    and a resent tick keeps its timestamp, so a batch reads only the affected partitions regardless of the stream's age.
    """

    schema = TICKS_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        output_dir: str,
        bar_size: str = "5 mins",
        regular_hours: bool = True,
        max_files_per_batch: int | None = None,
    ):
        super().__init__(spark, landing_dir, output_dir, max_files_per_batch)
        self.bar_size = bar_size
        self.regular_hours = regular_hours
        self.seen = PartitionedTable(
            spark, f"{output_dir}/seen", _SEEN_TICKS_SCHEMA, _hour_key("tick_time")
        )
        self.bars = PartitionedTable(
            spark, f"{output_dir}/bars", _BARS_SCHEMA, _hour_key("bar_start")
        )

    def transform(self, ticks_df: DataFrame) -> DataFrame:
        """Assign each trade to its bar interval."""
        return assign_trade_intervals(ticks_df, self.bar_size, self.regular_hours)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert new trades. Only IDs from earlier batches count as seen, so a replay finds the same new trades."""
        tick_hours, bar_hours = batch_df.agg(
            *(F.collect_set(table.partition) for table in (self.seen, self.bars))
        ).first()
        seen_ids_df = self.seen.read(tick_hours, batch_id).select("tick_id")
        new_trades_df = checkpoint(
            batch_df.dropDuplicates(["tick_id"]).join(
                seen_ids_df, "tick_id", "left_anti"
            )
        )
        self.seen.append(new_trades_df.select("tick_id", "tick_time"), batch_id)
        partial_bars_df = self.bars.read(bar_hours, batch_id).unionByName(
            build_partial_trade_bars(new_trades_df)
        )
        self.bars.replace(merge_trade_bars(partial_bars_df), batch_id)

    def read(self) -> DataFrame:
        """Return all bars, reflecting every trade received so far."""
        return finalize_trade_bars(self.bars.read())
