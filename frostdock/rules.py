"""Business rule codes and thresholds. All codes are case-sensitive."""

# Logins used by automated equipment. Their tasks do not count as labour.
MACHINE_LOGINS = ("AUTOLOC", "System")

# Longer tasks are treated as left open by mistake and excluded from costing.
MAX_TASK_MINUTES = 24 * 60

# Task codes.
UNCOSTED_CODES = ("RO", "PA", "RA")
BREAK_CODES = ("BR", "LU")
PICK_LINE_CODES = ("BP", "RO", "PL")
CASE_PICK_CODES = ("BP", "PL", "LP", "BA", "OP", "PT", "RP")
DOUBLE_STACK_CODE = "BP"
BLAST_FREEZE_CODE = "SP"
PUT_AWAY_CODE = "PW"

# Customer ID used to book non-billable work.
HOUSE_CUSTOMER = 0

# Master data: the guideline that allows stacked pallets, and the blast freezer qualifier.
DOUBLE_STACK_GUIDELINE = "RF051D"
BLAST_FREEZER_QUALIFIER = "BL"

# Qualifiers in a pallet's location history.
PUT_AWAY_QUALIFIER = "01"
SPLIT_QUALIFIER = "05"
SHIPPED_QUALIFIER = "09"

# CDC action code for a deleted source row.
DELETE_ACTION = "D"

# Audit column values: the feeds' source system, and the users recorded for loads and repairs.
SOURCE_SYSTEM = "WMS"
LOAD_ACTOR = "ADF_USER"
REPAIR_ACTOR = "ADF_FIX"

# Time zone for audit timestamps and business dates.
BUSINESS_ZONE = "America/New_York"
