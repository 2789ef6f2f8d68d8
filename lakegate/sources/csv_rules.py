"""The CSV dialect of the landing zone, as JVM-side regular expressions.

Dialect: comma delimiter, double-quote quoting, a doubled quote inside quotes
is one quote, a quoted field may hold commas and line breaks, text after a
closing quote belongs to the same field, a quote inside an unquoted field is
an ordinary character, and a quoted field left open at the end of the data
runs to the end. An empty field and ``""`` read as NULL; nothing is trimmed.

Every pattern uses possessive quantifiers so that long fields neither
backtrack nor recurse deeply.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# The rest of a quoted field up to (not including) its closing quote.
_QUOTED_REST = '(?:[^"]++|"")*+'
# One complete field: quoted (with any text after the closing quote) or unquoted.
_FIELD = f'(?:"{_QUOTED_REST}"[^,]*+|(?!")[^,]*+)'

# A line that starts outside quotes and ends inside an open quoted field.
OPENS_FROM_OUTSIDE = f'^(?:{_FIELD},)*+"{_QUOTED_REST}\\z'
# A line that starts inside a quoted field and still ends inside one.
STAYS_INSIDE = f'^{_QUOTED_REST}(?:"[^,]*+(?:,{_FIELD})*+,"{_QUOTED_REST})?\\z'

# Tokenizer over "," + record: each match is one field with its leading comma.
_TOKEN = f'(?s),("{_QUOTED_REST}"[^,]*+|"{_QUOTED_REST}\\z|(?!")[^,]*+)'
# A token that starts with a quote: group 1 the quoted text, group 2 what follows.
_QUOTED_TOKEN = '(?s)^"((?:[^"]++|"")*+)"?(.*+)$'


def clean_line(text: Column, line_no: Column) -> Column:
    """A physical line without the file's leading byte-order mark and without its final CR."""
    marked = (line_no == 1) & text.startswith(BYTE_ORDER_MARK)
    start = F.when(marked, 2).otherwise(1)
    returned = text.endswith("\r")
    kept = F.length(text) - F.when(marked, 1).otherwise(0) - F.when(returned, 1).otherwise(0)
    return F.when(marked | returned, F.substring(text, start, kept)).otherwise(text)


def line_function(text: Column) -> tuple[Column, Column]:
    """The line's effect on the 'inside a quoted field' state, as (flip, const).

    Lines without a quote character keep the state and need not be scanned.
    """
    # A line ends inside quotes only if its last quote opens a field or is the second of a doubled
    # one. Few lines do, and the others need no pattern.
    after = F.substring_index(text, '"', -1)
    may_end_inside = (
        ~text.contains('"')
        | text.endswith(F.concat(F.lit(',"'), after))
        | text.endswith(F.concat(F.lit('""'), after))
        | (text == F.concat(F.lit('"'), after))
    )
    from_out = (may_end_inside & text.rlike(OPENS_FROM_OUTSIDE)).cast("int")
    from_in = (may_end_inside & text.rlike(STAYS_INSIDE)).cast("int")
    flip = F.when((from_out == 1) & (from_in == 0), 1).otherwise(0)
    const = F.when(from_out == from_in, from_out)
    return flip, const


def split_fields(record: Column) -> Column:
    """Field values of one record: quotes removed, doubled quotes undone, '' as NULL."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_TOKEN), 1)

    def value(tok: Column) -> Column:
        quoted = F.concat(
            F.replace(F.regexp_extract(tok, _QUOTED_TOKEN, 1), F.lit('""'), F.lit('"')),
            F.regexp_extract(tok, _QUOTED_TOKEN, 2),
        )
        # Most quoted values end at their second quote and need no pattern.
        return (
            F.when(~tok.startswith('"'), F.when(tok != "", tok))
            .when(tok == '""', F.lit(None))
            .when(F.locate('"', tok, 2) == F.length(tok), F.substring(tok, F.lit(2), F.length(tok) - 2))
            .otherwise(F.nullif(quoted, F.lit("")))
        )

    # Most records hold no quote, and many no empty field; a plain split is several times faster.
    plain = F.split(record, ",")
    has_empty = record.contains(",,") | record.startswith(",") | record.endswith(",") | (record == "")
    return (
        F.when(record.contains('"'), F.transform(tokens, value))
        .when(has_empty, F.transform(plain, lambda v: F.when(v != "", v)))
        .otherwise(plain)
    )
