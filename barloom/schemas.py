"""Column names and explicit schemas for all landed inputs. Timestamps are timezone-naive, in exchange local time."""

PRICE_COLUMNS = ("open_px", "high_px", "low_px", "close_px")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_COLUMNS = ("ticker", "trade_date", *BAR_VALUE_COLUMNS)

# Fields selected from the research vendor's daily stock file, followed by the numeric subset.
SECURITY_FIELDS = (
    "permno",
    "date_text",
    "shrcd",
    "exchcd",
    "siccd",
    "ticker",
    "comnam",
    "prc",
    "vol",
    "ret",
    "dlret",
    "shrout",
)
SECURITY_NUMERIC_FIELDS = (
    "permno",
    "shrcd",
    "exchcd",
    "siccd",
    "prc",
    "vol",
    "ret",
    "dlret",
    "shrout",
)

_PRICE_FIELDS_DDL = ", ".join(f"{column} double" for column in PRICE_COLUMNS)

DAILY_BARS_SCHEMA = f"ticker string, trade_date date, {_PRICE_FIELDS_DDL}, volume double, fetched_at timestamp_ntz"
STORED_BARS_SCHEMA = (
    f"ticker string, trade_date date, {_PRICE_FIELDS_DDL}, volume double"
)
CONTRACT_BARS_SCHEMA = (
    "con_id bigint, bar_size string, what_to_show string, bar_time timestamp_ntz, "
    f"{_PRICE_FIELDS_DDL}, volume double, fetched_at timestamp_ntz"
)
TICKS_SCHEMA = (
    "tick_id bigint, con_id bigint, tick_time timestamp_ntz, "
    "trade_px double, trade_size bigint, bid_px double, ask_px double"
)
INSTRUMENTS_SCHEMA = (
    "con_id bigint, sec_type string, symbol string, exchange_code string, currency string, "
    "expiry string, strike double, option_right string, sec_id_type string, sec_id string"
)
PRICE_DOWNLOADS_SCHEMA = f"ticker string, trade_date date, {_PRICE_FIELDS_DDL}, adj_close double, volume bigint, fetched_at timestamp_ntz"
SECURITY_DAYS_SCHEMA = ", ".join(
    f"{field} string"
    for field in (*SECURITY_FIELDS, "issuno", "trdstat", "source_file")
)
MACRO_OBSERVATIONS_SCHEMA = (
    "series_id string, obs_date date, obs_value string, fetched_at timestamp_ntz"
)
MACRO_GROUPS_SCHEMA = "group_name string, series_id string"
UNIVERSES_SCHEMA = "universe string, ticker string"
CONSTITUENTS_SCHEMA = "symbol string, company string, sector string, notes string"

LANDED_TABLE_SCHEMAS = {
    "daily_bars": DAILY_BARS_SCHEMA,
    "contract_bars": CONTRACT_BARS_SCHEMA,
    "ticks": TICKS_SCHEMA,
    "instruments": INSTRUMENTS_SCHEMA,
    "price_downloads": PRICE_DOWNLOADS_SCHEMA,
    "security_days": SECURITY_DAYS_SCHEMA,
    "macro_observations": MACRO_OBSERVATIONS_SCHEMA,
    "macro_groups": MACRO_GROUPS_SCHEMA,
    "universes": UNIVERSES_SCHEMA,
    "constituents": CONSTITUENTS_SCHEMA,
}
