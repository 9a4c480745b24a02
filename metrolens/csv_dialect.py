"""CSV read and write options that round-trip any string losslessly."""

# Double quotes for spreadsheet compatibility. Preserve whitespace, and quote empty strings to distinguish from null.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# A null sentinel that never appears in the data stops Spark from reading quoted empty strings as null.
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\0",
}
