"""Migrate an index from plain partition directories to versioned tables."""

from carefold.runtime.folders import Folder
from carefold.sinks.index import index_table
from carefold.sinks.schemas import INDEX_TABLES
from carefold.sinks.versions import Store


def upgrade_index(root: Folder) -> None:
    """Create version 0 by moving each table's existing partitions into a single load. No data is copied.

    An interrupted migration can be completed by rerunning it.
    """
    store = Store(root)
    if store.history.numbers():
        raise ValueError(f"{root.path} has versions already")
    with store.change("upgrade") as draft:
        for table in INDEX_TABLES:
            index_table(draft, table).adopt()
