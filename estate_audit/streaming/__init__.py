"""Incremental evidence processing: streaming ingest, usage facts, live levels and batch upserts."""
from estate_audit.streaming.merge import read_usage_facts_table, upsert_facts_table

__all__ = [
    
     "read_usage_facts_table", "upsert_facts_table",
    
]
