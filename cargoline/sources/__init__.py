"""Where data comes from and where it goes: Parquet tables, CSV, catalog tables, JDBC."""
from cargoline.sources.storage import new_run_id, run_folder, shared_dir
from cargoline.sources.tables import read_table, table_path

__all__ = [
    "new_run_id",
    "read_table",
    "run_folder",
    "shared_dir",
    "table_path",
]
