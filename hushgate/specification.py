"""Reference DuckDB SQL for each job's output over the input tables. The tests validate the jobs against it.

A job's query is in `sql/<job>.sql` next to its module. It may use the tables defined in `terms.sql` and the `$name`
placeholders for the expressions below. The queries favor obvious correctness over performance.
"""

import inspect
from collections.abc import Callable
from pathlib import Path
from string import Template

TOKEN_SQL = r"'(?:[\pL\p{Nd}]\p{Mn}*|_)+'"
BLANK_SQL = r"'[\x09-\x0D\x1C-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*'"
TOKENS_SQL = (
    f"list_transform(regexp_extract_all(text, {TOKEN_SQL}), lambda token: lower(token))"
)

# DuckDB regular expressions do not support lookaround, so masking first inserts two control characters at every word
# boundary. A match of `entry` consumes one of them at each end.
DELIMITED_TOKENS_SQL = (
    r"regexp_replace({}, $token, chr(2) || chr(1) || '\0' || chr(2) || chr(1), 'g')"
)
DELIMITED_ENTRY_SQL = f"chr(1) || trim({DELIMITED_TOKENS_SQL.format('entry')}, chr(1) || chr(2)) || chr(2)"
ASCII_CASE_PATTERN_SQL = f"""array_to_string(list_transform(
    regexp_extract_all({DELIMITED_ENTRY_SQL}, '(?s).'),
    lambda c: CASE WHEN c BETWEEN 'a' AND 'z' THEN '[' || c || upper(c) || ']' ELSE regexp_escape(c) END), '')"""
ANY_CASE_PATTERN_SQL = f"'(?i)' || regexp_escape({DELIMITED_ENTRY_SQL})"
MASK_REPLACEMENT_SQL = (
    r"repeat('*', length(entry) + len(regexp_extract_all(entry, '[^\x00-\x{FFFF}]')))"
)


def _build_mask_entry_sql(text_sql: str, pattern: str) -> str:
    return f"translate(regexp_replace({DELIMITED_TOKENS_SQL.format(text_sql)}, {pattern}, {MASK_REPLACEMENT_SQL}, 'g'), chr(1) || chr(2), '')"


# The `text` column after one masking pass over the sorted `entries` list.
MASKED_SQL = f"list_reduce(entries, lambda so_far, entry: {_build_mask_entry_sql('so_far', ASCII_CASE_PATTERN_SQL)}, text)"
MASKED_ANY_CASE_SQL = f"list_reduce(entries, lambda so_far, entry: {_build_mask_entry_sql('so_far', ANY_CASE_PATTERN_SQL)}, text)"

# A prefilter for whether `entry` can match `text`, and the number of whole-word matches.
MAY_MATCH_SQL = "(contains(lower(text), entry) OR contains(entry, '*'))"
OCCURRENCES_SQL = f"len(regexp_extract_all({DELIMITED_TOKENS_SQL.format('text')}, {ASCII_CASE_PATTERN_SQL}))"

_EXPRESSIONS = {
    "blank": BLANK_SQL,
    "tokens": TOKENS_SQL,
    "masked": MASKED_SQL,
    "masked_any_case": MASKED_ANY_CASE_SQL,
    "may_match": MAY_MATCH_SQL,
    "occurrences": OCCURRENCES_SQL,
}


def expand_sql_template(statement: str) -> str:
    """Prepend the shared table definitions to a statement and substitute the expression placeholders."""
    shared_sql = Path(__file__).with_name("terms.sql").read_text(encoding="utf-8")
    full_sql = f"{shared_sql}SELECT * FROM (\n{statement})"
    return Template(Template(full_sql).safe_substitute(_EXPRESSIONS)).substitute(
        token=TOKEN_SQL
    )


def get_sql_path(job: Callable) -> Path:
    """Return the path of the job's reference SQL file, which may not exist."""
    return Path(inspect.getfile(job)).with_name("sql") / f"{job.__name__}.sql"


def load_job_sql(job: Callable) -> str:
    """Load the fully expanded reference query for a job run with its default parameters."""
    return expand_sql_template(get_sql_path(job).read_text(encoding="utf-8"))
