"""Fixed values of the tracing rules."""

# Local wall time of every request is UTC+8.
LOCAL_OFFSET_HOURS = 8

# A case is recent when it lies at most this many days before the as-of instant.
LOOKBACK_DAYS = 14

# Health monitoring lasts this many days from the latest exposure date.
MONITOR_DAYS = 14

# Status values written into the visit log.
CHECK_IN = "Check-in"
CHECK_OUT = "Check-out"

# Request kinds of single and family visits.
RPC_CHECK_IN = "CheckIn"
RPC_CHECK_OUT = "CheckOut"
RPC_FAMILY_CHECK_IN = "CheckInFamily"
RPC_FAMILY_CHECK_OUT = "CheckOutFamily"

# Default as-of instant of the exposure jobs, in local time.
DEFAULT_AS_OF = "2024-03-25 12:00:00"

# Rosters and lists of IDs with at most this many rows are broadcast.
BROADCAST_ROW_LIMIT = 200_000

# History lines are numbered within blocks of this many successive request numbers,
# so that a frequent visitor's rows are spread over several tasks.
NUMBERING_BLOCK = 20_000_000
