"""Reading extracts and storing tables."""

from matricula.sources.extracts import Extracts
from matricula.sources.schemas import SchemaMismatch
from matricula.sources.warehouse import Warehouse

__all__ = ["Extracts", "SchemaMismatch", "Warehouse"]
