"""Raw-table readers with declared schemas, the CSV seed loader, and stored tables."""

from roamcart.sources.raw import (
    RAW_SCHEMAS,
    read_app_users,
    read_countries,
    read_fx_rate_pulls,
    read_fx_rates,
    read_status_log,
    seed_csv_load,
    source_scan,
)
from roamcart.sources.tables import (
    StoredTable,
    full_refresh_write,
    partitioned_clustered_write,
    publish_view,
    read_table,
    write_table,
)

__all__ = [
    "RAW_SCHEMAS",
    "StoredTable",
    "full_refresh_write",
    "partitioned_clustered_write",
    "publish_view",
    "read_app_users",
    "read_countries",
    "read_fx_rate_pulls",
    "read_fx_rates",
    "read_status_log",
    "read_table",
    "seed_csv_load",
    "source_scan",
    "write_table",
]
