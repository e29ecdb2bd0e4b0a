"""Long KPI layout shared by every KPI group: ``(deployment, family, vendor, city, bucket, value)``."""

KPI_COLUMNS = ["deployment", "family", "vendor", "city", "bucket", "value"]
UNKNOWN = "UNKNOWN"
