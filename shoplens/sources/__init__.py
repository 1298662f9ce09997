"""Reading, loading, exporting and publishing the shop's tables."""

from shoplens.sources.tables import ShopTables, read_raw

__all__ = ["ShopTables", "read_raw"]
