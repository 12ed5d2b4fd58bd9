"""Reserved column names used throughout the library."""

# The load that ingested a source row; later loads have higher numbers.
LOAD_NO = "load_no"

# The validity interval of a row version in a history (SCD Type 2) table.
START_AT = "__start_at"
END_AT = "__end_at"
IS_CURRENT = "__is_current"

# Row metadata stored in keyed tables and hidden from readers.
BATCH = "_batch"
SEQUENCE = "_sequence"
TIE_BREAKER = "_tie"
DELETED = "_deleted"
CLOSED = "_closed"

# The range of epoch hours that a stored row spans. Data skipping works on integers, but not on timestamp_ntz.
FIRST_HOUR = "_first_hour"
LAST_HOUR = "_last_hour"

# The sub-partition of a hot key that a row is assigned to while window functions are evaluated.
SLICE = "_slice"

METADATA_COLUMNS = (
    BATCH,
    SEQUENCE,
    TIE_BREAKER,
    DELETED,
    CLOSED,
    FIRST_HOUR,
    LAST_HOUR,
    SLICE,
)
