"""Default names and policies of the report lake and its warehouse.

Every job takes these as parameters; the values here are the defaults the lake was set up with.
"""

from __future__ import annotations

from datetime import datetime, timezone

# Lifecycle rules: zone prefix (without the trailing '/') and days an object may stay there.
RETENTION_DAYS = {
    "incoming": 7,
    "processed/pdfs": 365,
    "processed/excel": 180,
    "snapshots": 30,
}

# The eight metric tables of the warehouse, in the order the extraction fills them.
METRIC_TABLES = (
    "fiscal_years", "env_metrics", "financials", "social_metrics",
    "board_metrics", "market_split", "brand_lines", "drink_volumes",
)

# The warehouse as the inventory sees it: the company list, the ledger and the metric tables.
WAREHOUSE_TABLES = ("companies", "hash_ledger") + METRIC_TABLES

# Sensitivity of each table, by exact name: metric tables are public, the ledger and the run log
# internal. Any other table is unclassified ('UNKNOWN').
CLASSIFICATION = {
    "fiscal_years": "PUBLIC", "env_metrics": "PUBLIC", "financials": "PUBLIC",
    "social_metrics": "PUBLIC", "board_metrics": "PUBLIC", "market_split": "PUBLIC",
    "brand_lines": "PUBLIC", "drink_volumes": "PUBLIC",
    "hash_ledger": "INTERNAL", "maintenance_log": "INTERNAL",
}
UNCLASSIFIED = "UNKNOWN"

# Where ingestion looks for new reports and where it archives them.
INCOMING_PREFIX = "incoming/"
REPORT_SUFFIX = ".pdf"
ARCHIVE_PREFIX = "processed/pdfs/"
DEFAULT_COLLECTION = "annual_reports"

# The extractor's "unknown" value in metric columns.
SENTINEL = -1

# Catalog naming.
LAKE_BUCKET = "report-lake"
WAREHOUSE_PROJECT = "warehouse"
WAREHOUSE_DATASET = "Reports"
CATALOG_OWNER = "data_engineering_team"
PREFIX_DESCRIPTION = "Dossier GCS — {prefix}"

# Register-of-processing check texts.
LEDGER_RULE = "REGISTRE_TRAITEMENTS"
PERSONAL_DATA_RULE = "NO_PERSONAL_DATA"
LEDGER_DETAIL = "{n} entrées"
PERSONAL_DATA_DETAIL = "declared: the reports are published by the companies; their text is not examined"

# The run time the examples and checks use.
EXAMPLE_AS_OF = datetime(2024, 2, 1, tzinfo=timezone.utc)
