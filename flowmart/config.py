"""Constants of the warehouse: zones, switches, feeds and keys."""

from __future__ import annotations

# Wall-clock zone of the warehouse; zoneless times and day keys use it.
WAREHOUSE_ZONE = "Europe/Moscow"

# Switches whose traffic counters are reported in bits, not bytes.
BIT_SWITCHES = (0, 1, 2)

# Lookup default for a subscriber line that is in no subscriber export.
ZERO_UUID = "00000000-0000-0000-0000-000000000000"

# The six switch feeds: feed name, switch id, file extension and delimiter.
FEEDS = (
    ("66.1", 0, "txt", "|"),
    ("66.2", 1, "txt", "|"),
    ("66.3", 2, "txt", "|"),
    ("62.0", 3, "csv", ","),
    ("69.0", 4, "csv", ","),
    ("65.0", 5, "csv", ","),
)

# Delimiter of each log file dialect, by extension.
DIALECTS = {"txt": "|", "csv": ","}

# Column names of a switch log header, misspelt Duartion included.
LOG_COLUMNS = (
    "IdSession", "IdPSX", "IdSubscriber", "StartSession",
    "EndSession", "Duartion", "UpTx", "DownTx",
)

# A delivered record is identified by this key; a session by the shorter one.
RECORD_KEY = ("idPSX", "sourceFile", "idSubscriber", "idSession", "startSession")
SESSION_KEY = ("idPSX", "idSession", "idSubscriber")

# Order in which a closing record competes for a session's end: latest arrival wins.
END_ORDER = ("created_at", "sourceFile", "startSession", "endSession")

# Order in which deliveries of one record compete: latest arrival, then larger values.
DELIVERY_ORDER = ("created_at", "upTx", "downTx", "duration", "endSession")

# Staging and record-layer rows expire this long after ingestion.
RETENTION = "3 days"
