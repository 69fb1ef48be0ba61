"""Store range planning for retail chains on PySpark."""

from shelfsmith.session import build_session
from shelfsmith.settings import Settings
from shelfsmith.sources.warehouse import Warehouse

__all__ = ["Settings", "Warehouse", "build_session"]
