"""Find and redact keys, tokens and passwords using only Spark SQL functions.

A high-recall regex extracts candidates. Most are false positives: hashes, ids, code identifiers and
placeholders. A random forest trained on labelled findings separates these from secrets, using each
candidate's length, character transitions, dictionary word coverage, document path and surrounding
context as features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.llm.expressions import let, quoted
from deckmill.llm.forest import Forest
from deckmill.sources.files import Scratch

REDACTION_MARKER = "[SECRET]"
# Maximum number of labelled findings used for training.
SAMPLE_SIZE = 200_000
# Size of the context window on each side of a candidate, in characters.
CONTEXT_CHARS = 48

# Keywords that precede a password, and those that precede any kind of credential.
PASSWORD_KEYWORDS = "password|passwd|passphrase|pwd"
CREDENTIAL_KEYWORDS = (
    f"secret|token|{PASSWORD_KEYWORDS}|key|credentials|credential|auth|bearer"
)

_KEY_LABEL = r"[A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
# A private key block, including header fields. Newlines may be JSON-escaped.
# A truncated key matches through its last body line.
_PRIVATE_KEY = (
    rf"-----BEGIN {_KEY_LABEL}(?:(?:[\s\w+/=\\:,.()]++|-(?!-))*+-----END {_KEY_LABEL}"
    r"|(?:(?:\s|\\[rn])++[\w+/=]{16,}+)*+)"
)
# Other candidates must stop at a private key header, or they would prevent that key from matching.
_NOT_KEY_HEADER = rf"(?!-----BEGIN {_KEY_LABEL})"
_VALUE_CHAR = rf'(?:{_NOT_KEY_HEADER}[^\s"\x27`,;<>])'
_TOKEN_CHAR = rf"(?:{_NOT_KEY_HEADER}[\w+/-])"
# A value of at least 8 characters assigned to any name.
_ASSIGNED_VALUE = rf'(?<=[=:][ \t]{{0,2}}["\x27]?)(?!//|=){_VALUE_CHAR}{{8,}}+'
_LONG_VALUE_PATTERNS = [
    _ASSIGNED_VALUE,
    # A long token with a digit or a camelCase transition; JWTs have three such segments.
    r"(?<![+/-])(?=[\w+/-]{16})(?=[\w+/-]*?(?:\d|[a-z][A-Z]))"
    rf"{_TOKEN_CHAR}++(?:\.{_TOKEN_CHAR}{{12,}}+){{0,2}}+={{0,2}}+",
    # An AWS access key id, which may happen to contain no digits.
    r"A[KS]IA[A-Z]{16}\b",
]
# Separator between a credential keyword and its value: an operator, "is" or whitespace, then quotes.
_KEY_VALUE_SEPARATOR = r'(?:(?:\s++(?i:is))?+["\x27\]]*+\s*+[=:]++>?+\s*+|\s++(?i:is)\s++|[ \t]++)["\x27`]*+'
# The last three letters of the keywords, a much cheaper lookbehind than the full keywords.
_KEYWORD_SUFFIX = "".join(
    f"[{''.join(w[n] for w in CREDENTIAL_KEYWORDS.split('|'))}]" for n in (-3, -2, -1)
)
# A long identifier is itself a candidate, and its match may have consumed the following operator.
_CREDENTIAL_CONTEXT = (
    rf'(?=[\s=:"\x27\]])(?<=(?i:{_KEYWORD_SUFFIX}))(?<=(?i:{CREDENTIAL_KEYWORDS})){_KEY_VALUE_SEPARATOR}'
    rf'|(?<=[=:])(?<=(?i:{CREDENTIAL_KEYWORDS}).)\s*+["\x27`]*+'
)
# A value of any length, excluding a trailing period. Does not match the next credential's name.
_ANY_VALUE = (
    rf'(?![\w.-]++(?<=(?i:{CREDENTIAL_KEYWORDS}))["\x27\]]*+\s*+[=:])'
    rf"(?:{_ASSIGNED_VALUE}|(?:(?!\.(?!{_VALUE_CHAR})){_VALUE_CHAR})++)"
)
# Matches never start mid-word. That check and the two lookarounds before the long value patterns
# cheaply reject nearly all positions in prose. The only capture group is the leading separator,
# which is consumed so that it can have any length, but is not part of the value.
CANDIDATE_PATTERN = (
    rf"(?!(?<=\w)\w)(?:{_PRIVATE_KEY}|({_CREDENTIAL_CONTEXT})(?:{_PRIVATE_KEY}|{_ANY_VALUE})"
    rf"|(?<!\w)(?=\S{{8}})(?:{'|'.join(_LONG_VALUE_PATTERNS)}))"
)

# Common words in code identifiers, file paths and placeholders.
DICTIONARY = """
about access account action add admin api app application array asset auth base bucket buffer build
builder cache call change check class client code column com component config connection content
context controller count create credential current data database date default delete demo dev
document dummy element env environ error event example exception factory fake field file find folder
form from function get handler header here home host html http image index info input insert item
java json key lib list load local login main manager map message method model module name new node
not null number object option org output page param parse pass password path placeholder private
process project provider public query read redacted release replace report request required resource
response result sample search secret server service session set setting source src static status
store string table temp test text the this time todo token type update url user usr util value
variable version view with write xxx your
""".split()
# Credential prefixes used by well-known services.
KNOWN_PREFIX = (
    r"A[KS]IA[A-Z0-9]{16}|AIza|gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-\w{20}"
    r"|npm_\w{30}|hf_\w{30}|eyJ[\w-]+\.|-----BEGIN"
)
# Keywords that precede a benign identifier, and keywords that indicate sample data.
BENIGN_KEYWORDS = (
    r"commit|sha\d*|md5|hash|checksum|digest|integrity|etag|revision|version|id|order"
)
SAMPLE_KEYWORDS = "example|sample|dummy|fake|placeholder"
# Path patterns for tests, documentation and lock files, and for configuration files.
SAMPLE_PATH = r"(?:^|/)(?:tests?|docs?|examples?|fixtures?)/|[.-]lock\b|\.sum$"
SETTINGS_PATH = (
    r"\.(?:env|ini|cfg|conf|toml|ya?ml|properties|pem)$|credentials|secrets|settings"
)


def find_candidates(
    docs: DataFrame, text_col: str = "text", path: str | None = None
) -> DataFrame:
    """Return one row per candidate secret, for manual labelling.

    Each row has the document's columns except the text, plus `value`, `before`, `after` and `path`.
    """
    candidates_expr = let(
        "transform(values, (value, n) -> "
        f"named_struct('value', value, 'before', {_LEFT_CONTEXT_EXPR}, 'after', {_RIGHT_CONTEXT_EXPR}))",
        values=_candidate_values_expr(text_col),
        gaps=_surrounding_text_expr(text_col),
    )
    exploded_df = docs.withColumn("path", F.expr(_path(path))).withColumn(
        text_col, F.explode(F.expr(candidates_expr))
    )
    candidate_cols = {
        field: F.col(quoted(text_col))[field] for field in ("value", "before", "after")
    }
    return exploded_df.withColumns(candidate_cols).drop(text_col)


def train_secret_forest(
    findings: DataFrame,
    n_trees: int = 25,
    max_depth: int = 8,
    sample_size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> Forest:
    """Train a random forest on `find_candidates` output labelled with a boolean `is_secret`.

    Uses a hash-based sample of at most `sample_size` findings. Rows without a value or a label are
    dropped, and other nulls are treated as empty strings. Raises ValueError if no findings remain.
    """
    columns = ["value", "before", "after", "path", "is_secret"]
    with Scratch(findings.sparkSession, "findings") as scratch:
        labelled_df = scratch.hold(findings.select(columns)).filter(
            "value != '' AND is_secret IS NOT NULL"
        )
        sample_df = (
            labelled_df.fillna("").orderBy(F.xxhash64(*columns)).limit(sample_size)
        )
        training_df = scratch.hold(
            sample_df.selectExpr(
                f"{_FEATURE_ARRAY_EXPR} AS features", "is_secret AS label"
            )
        )
        if training_df.isEmpty():
            raise ValueError("a forest needs labelled findings to learn from")
        return Forest.train(training_df, n_trees, max_depth, seed)


def scan_secrets(
    docs: DataFrame,
    forest: Forest,
    threshold: float = 0.5,
    text_col: str = "text",
    path: str | None = None,
) -> DataFrame:
    """Add `n_candidates`, `secrets` and `redacted_text` to every row, without a shuffle.

    `secrets` lists the candidates whose `score` (the fraction of trees voting for them) is at least
    `threshold`, with their zero-based `start` and `length` in characters. `redacted_text` replaces
    them with `REDACTION_MARKER`. A null path is treated as empty. Null and empty texts have no
    candidates and are left unchanged. Rows are scanned independently, including duplicates, and
    empty input yields an empty DataFrame.
    """
    score_expr = let(
        forest.vote_share("features"),
        before=_LEFT_CONTEXT_EXPR,
        after=_RIGHT_CONTEXT_EXPR,
        features=_FEATURE_ARRAY_EXPR,
    )
    is_secret = f"scores[n] >= {float(threshold)!r}D"
    finding_expr = (
        "named_struct('start', ends[n] - length(values[n]), 'length', length(values[n]),"
        " 'score', scores[n])"
    )
    redacted_expr = (
        f"concat(if({is_secret}, '{REDACTION_MARKER}', values[n]), gaps[n + 1])"
    )
    result_expr = let(
        "struct(size(values) AS n_candidates,"
        f" transform(filter(places, n -> {is_secret}), n -> {finding_expr}) AS secrets,"
        f" concat(gaps[0], array_join(transform(places, n -> {redacted_expr}), '')) AS text)",
        gaps=_surrounding_text_expr(text_col),
        path=_path(path),
        places="sequence(0, size(values) - 1)",
        scores=f"transform(values, (value, n) -> {score_expr})",
        ends=_cumulative_sum_expr(
            "transform(places, n -> length(gaps[n]) + length(values[n]))"
        ),
    )
    scan_expr = let(
        f"if(size(values) > 0, {result_expr}, NULL)",
        values=_candidate_values_expr(text_col),
    )
    return docs.withColumn("secrets", F.expr(scan_expr)).withColumns(
        {
            "n_candidates": F.coalesce("secrets.n_candidates", F.lit(0)),
            "secrets": F.coalesce("secrets.secrets", F.array()),
            "redacted_text": F.coalesce("secrets.text", quoted(text_col)),
        }
    )


def _matches_expr(text_col: str, group: int) -> str:
    return f"regexp_extract_all({quoted(text_col)}, r'{CANDIDATE_PATTERN}', {group})"


def _candidate_values_expr(text_col: str) -> str:
    stripped_expr = f"zip_with(hits, {_matches_expr(text_col, 1)}, (hit, lead) -> substr(hit, length(lead) + 1))"
    return let(
        f"if(size(hits) > 0, {stripped_expr}, hits)", hits=_matches_expr(text_col, 0)
    )


def _surrounding_text_expr(text_col: str) -> str:
    """Build SQL for the text before each candidate, followed by the text after the last one."""
    unmatched_expr = f"split({quoted(text_col)}, r'{CANDIDATE_PATTERN}')"
    return f"zip_with({unmatched_expr}, {_matches_expr(text_col, 1)}, (gap, lead) -> concat_ws('', gap, lead))"


def _path(path: str | None) -> str:
    return f"coalesce(string({quoted(path)}), '')" if path else "''"


def _cumulative_sum_expr(array_expr: str, block_size: int = 256) -> str:
    """Build SQL for an array's cumulative sum. Precomputed block sums keep long arrays fast."""

    def sum_expr(array: str) -> str:
        return f"aggregate({array}, 0L, (sum, term) -> sum + term)"

    block = f"slice(terms, b * {block_size} + 1, {block_size})"
    full_blocks = f"slice(blocks, 1, int(i DIV {block_size}))"
    partial_block = f"slice(terms, i - i % {block_size} + 1, i % {block_size} + 1)"
    return let(
        f"transform(terms, (own, i) -> {sum_expr(full_blocks)} + {sum_expr(partial_block)})",
        terms=array_expr,
        blocks=f"transform(sequence(0, int(size(terms) DIV {block_size})), b -> {sum_expr(block)})",
    )


def _char_ratio_expr(pattern: str) -> str:
    return f"1 - length(regexp_replace(value, r'{pattern}', '')) / length(value)"


def _preceded_by_expr(pattern: str) -> str:
    return rf"before RLIKE r'(?i)(?:{pattern})(?:\sis)?\W*$'"


# A long identifier before a value can itself be a candidate, but must still count as context.
# Collapse alignment whitespace so that it cannot push the identifier out of the context window.
_LEFT_CONTEXT_EXPR = (
    r"right(regexp_replace(concat_ws('', get(values, n - 1), gaps[n]), r'\s{2,}', ' '),"
    f" {CONTEXT_CHARS})"
)
_RIGHT_CONTEXT_EXPR = f"left(gaps[n + 1], {CONTEXT_CHARS})"

_FEATURE_EXPRS = [
    "length(value)",
    # Character features: class transitions, repeated characters and class ratios.
    r"regexp_count(value, r'[a-z]+|[A-Z]+|\d+|[^a-zA-Z\d]+') / length(value)",
    r"regexp_count(value, r'(.)(?=\1)') / length(value)",
    _char_ratio_expr(r"\d+"),
    _char_ratio_expr(r"[\da-fA-F]+"),
    _char_ratio_expr(r"[^a-zA-Z\d]+"),
    f"value RLIKE r'^(?:{KNOWN_PREFIX})'",
    # Dictionary coverage.
    _char_ratio_expr(f"(?i){'|'.join(sorted(DICTIONARY, key=len, reverse=True))}"),
    # Whether the value looks like a natural-language word.
    r"value RLIKE r'^\p{P}*\p{L}\p{Ll}*(?:-\p{Ll}+)?\p{P}*$'",
    # Path features.
    f"path RLIKE r'(?i){SAMPLE_PATH}'",
    f"path RLIKE r'(?i){SETTINGS_PATH}'",
    # Context features. A username in a URL also signals that a password follows.
    rf"{_preceded_by_expr(CREDENTIAL_KEYWORDS)} OR before RLIKE r'://[^\s/:]*:$' AND value LIKE '%@%'",
    _preceded_by_expr(f"{PASSWORD_KEYWORDS}|bearer"),
    r"before RLIKE r'[=:]\W*$'",
    _preceded_by_expr(rf"(?:\b|_)(?:{BENIGN_KEYWORDS})"),
    f"concat(before, ' ', after) RLIKE r'(?i){SAMPLE_KEYWORDS}'",
    r"before RLIKE r'(?:://|;base64,)\S*$'",
]
_FEATURE_ARRAY_EXPR = (
    f"array({', '.join(f'double({feature})' for feature in _FEATURE_EXPRS)})"
)
