"""Readers and writers: trip files, the zone lookup, the published table, the ledger."""
