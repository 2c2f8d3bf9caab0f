"""Column expressions built from Spark built-ins."""

from keyflow.functions.payload import (
    decode_transaction,
    parse_local_timestamp,
    transaction_json,
    transaction_text,
    with_transaction,
)
from keyflow.functions.records import (
    append_header,
    bytes_to_count,
    count_to_bytes,
    first_header,
    has_header,
    header_count,
    header_text,
    named_header,
)
from keyflow.functions.text import comma_fields, lower_text, space_tokens, utf8_text, utf8_valid
from keyflow.functions.votes import ALLOWED_COLOURS, parse_vote

__all__ = [
    "ALLOWED_COLOURS", "append_header", "bytes_to_count", "comma_fields", "count_to_bytes",
    "decode_transaction", "first_header", "has_header", "header_count", "header_text",
    "lower_text", "named_header", "parse_local_timestamp", "parse_vote", "space_tokens",
    "transaction_json", "transaction_text", "utf8_text", "utf8_valid", "with_transaction",
]
