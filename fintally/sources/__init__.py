"""Raw sources (declared schemas and readers) and table sinks."""

from fintally.sources.schemas import SOURCE_SCHEMAS
from fintally.sources.sinks import publish_view, write_table
from fintally.sources.tables import Sources, read_source, sized_broadcast

__all__ = ["SOURCE_SCHEMAS", "Sources", "publish_view", "read_source", "sized_broadcast", "write_table"]
