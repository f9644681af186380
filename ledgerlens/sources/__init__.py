"""Sources and sinks: typed readers, SQL registration, CSV export and import."""

from ledgerlens.sources.schemas import TABLE_SCHEMAS
from ledgerlens.sources.tables import load_tables, read_table, register_tables, table_profile, write_table

__all__ = ["TABLE_SCHEMAS", "load_tables", "read_table", "register_tables", "table_profile", "write_table"]
