"""Readers and writers of the client, upload and code-book tables."""

from riskloom.sources.accounts import (
    ACCOUNT_SCHEMA,
    CODE_BOOK_SCHEMA,
    read_accounts,
    read_accounts_csv,
    read_code_book,
)
from riskloom.sources.uploads import UPLOAD_SCHEMA, read_uploads
from riskloom.sources.sinks import write_table, write_split

__all__ = [
    "ACCOUNT_SCHEMA",
    "CODE_BOOK_SCHEMA",
    "UPLOAD_SCHEMA",
    "read_accounts",
    "read_accounts_csv",
    "read_code_book",
    "read_uploads",
    "write_table",
    "write_split",
]
