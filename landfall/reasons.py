"""Rejection reason codes for the quarantine's ``reason`` column."""

# Pages and links
BAD_STATUS = "bad_status"
NO_DISPLAY_NAME = "no_display_name"
UNSUPPORTED_FORMAT = "unsupported_format"
NO_RESPONSE = "no_response"
DUPLICATE_LINK = "duplicate_link"

# Archives and their members
CORRUPT_ARCHIVE = "corrupt_archive"
DAMAGED_MEMBER = "damaged_member"
NESTED_TOO_DEEP = "nested_too_deep"
NO_DATA = "no_data"

# Files and stored objects
KEY_EXISTS = "key_exists"
OVERWRITTEN = "overwritten"
MALFORMED_KEY = "malformed_key"
BINARY_CONTENT = "binary_content"
UNCLAIMED_OBJECT = "unclaimed_object"
UNFINISHED_UPLOAD = "unfinished_upload"
BAD_HEADER = "bad_header"
RAGGED_RECORD = "ragged_record"

# Ledger records
NULL_URL = "null_url"
NULL_TIME = "null_time"
