"""Text file formats for output read by people and external tools."""

import uuid

from refundery.storage.versioned import FileFormat

JSON_LINES = FileFormat("json", read_options={"mode": "FAILFAST"})

TEXT_LINES = FileFormat("text", read_options={"lineSep": "\n"})

_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Null is written as an empty field and the empty string as "". Spark reads both as null unless
# nullValue is a sentinel that never occurs in the data. Files are capped to fit a spreadsheet's row limit.
SPREADSHEET_CSV = FileFormat(
    "csv",
    write_options={**_CSV_DIALECT, "maxRecordsPerFile": "1000000"},
    read_options={
        **_CSV_DIALECT,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    },
)
