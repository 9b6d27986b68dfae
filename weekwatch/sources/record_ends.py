"""Find CSV record boundaries from compact summaries of a file's byte ranges.

A quote at the start of a field is *closed* if the next unescaped quote precedes a comma, a line end or the end of
the file. Otherwise the record ends with its line, so a stray quote corrupts only one record regardless of file size.

A task summarizing a range knows neither whether it starts inside quotes, nor whether a quote left open at its end
closes later, so the summary covers every case. A backward pass over a file's summaries then determines which open
quotes close, and a forward pass determines which ranges start inside quotes.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence

SUMMARY_SCHEMA = "closes boolean, first_ends array<bigint>, open_quotes array<bigint>"

_QUOTED_CONTENT = rb'(?:[^"]++|"")*+'
_QUOTED_FIELD_TAIL = rb'%s"(?:\r(?=\n))?+(?![^,\n])' % _QUOTED_CONTENT
_FIELD = rb'(?>"%s|"[^\n]*+|[^,\n]*+)' % _QUOTED_FIELD_TAIL

_NEXT_QUOTE = re.compile(rb'%s"(,|\r?\n|\Z)?' % _QUOTED_CONTENT)
_RECORD = re.compile(rb"%s(?:,%s)*+\n" % (_FIELD, _FIELD))
_UP_TO_OPEN_QUOTE = re.compile(
    rb'(?:[^"]++|(?<=[^,\n])"|"%s|"(?=%s")[^\n]*+)*+'
    % (_QUOTED_FIELD_TAIL, _QUOTED_CONTENT)
)


def summarize_boundaries(lines: bytes, offset: int) -> dict:
    """Summarize the record boundaries in complete ``lines`` that start at byte ``offset`` of their file.

    ``closes`` indicates whether the first unescaped quote would close a field, and is None if there is no such quote.
    Each list has two entries, for starting outside and inside quotes: ``first_ends`` holds the end offset of the first
    record, and ``open_quotes`` the offset of a quote that only later lines can close.
    """
    if offset == 0 and lines.startswith(BOM_UTF8):
        lines = lines.removeprefix(BOM_UTF8)
        offset = len(BOM_UTF8)
    first_ends, open_quotes = [], []
    for text, start in ((lines, offset), (b'"' + lines, offset - 1)):
        first_record = _RECORD.match(text)
        resolved_end = _UP_TO_OPEN_QUOTE.match(text).end()
        first_ends.append(first_record and start + first_record.end())
        open_quotes.append(start + resolved_end if resolved_end < len(text) else None)
    next_quote = _NEXT_QUOTE.match(lines)
    return {
        "closes": next_quote and next_quote[1] is not None,
        "first_ends": first_ends,
        "open_quotes": open_quotes,
    }


def find_record_ends(summaries: Sequence[dict]) -> Iterator[int]:
    """Yield the first record end offset in each range that has one, given all of a file's summaries in order."""
    closes_later = [False]
    for summary in reversed(summaries[1:]):
        closes_later.append(
            closes_later[-1] if summary["closes"] is None else summary["closes"]
        )
    in_quotes = False
    for summary, closes in zip(summaries, reversed(closes_later), strict=False):
        first_end = summary["first_ends"][in_quotes]
        open_quote = summary["open_quotes"][in_quotes]
        in_quotes = closes and open_quote is not None
        if first_end and not (in_quotes and open_quote < first_end):
            yield first_end
