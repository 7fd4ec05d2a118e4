"""Synthetic labelled findings to bootstrap training until a team has its own reviewed findings.

Each scenario pairs value templates with the contexts in which such values appear. The random parts
are derived from hashes of the row id, so none is a real credential.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckmill.llm.secret_scan import DICTIONARY

EXAMPLES_PER_SCENARIO = 400

# Value templates. Each placeholder in braces is replaced by the matching entry in `_random_parts`.
_DIGESTS = ["{hex}", "{hex}", "{HEX}", "{uuid}"]
_RANDOM_STRINGS = [*_DIGESTS, "{alnum}", "{base64}"]
_PASSWORDS = ["{short}", "{short}!", "{short}#{small}", "{name}{small}!", "{shorthex}"]
_SHORT_PASSWORDS = [
    "{tiny}{digit}",
    "{digit}{tiny}",
    "{stem}{digit}",
    "{stem}{small}",
    "{pin}",
]
_WORDS = [
    "{word}",
    "{name}",
    "{Name}",
    "{stem}",
    "{stem}",
    "{stem}é",
    "{stem}:",
    "({stem})",
    "of",
]
_LITERALS = [
    "None",
    "null",
    "true",
    "false",
    "str",
    "{word}",
    "{digit}",
    "***",
    "{",
    "-",
    "$1",
]
_PROVIDER_TOKENS = [
    "AKIA{caps}",
    "ASIA{caps}",
    "AIza{alnum}",
    "ghp_{alnum}",
    "glpat-{alnum}",
    "xoxb-{digits}-{alnum}",
    "sk_live_{alnum}",
    "eyJ{alnum}.eyJ{base64}.{alnum}",
    "-----BEGIN PRIVATE KEY-----\n{blob}\n-----END PRIVATE KEY-----",
]
_PLACEHOLDERS = [
    "your_{word}_here",
    "YOUR_{WORD}_KEY",
    "${{WORD}_TOKEN}",
    "xxxxxxxxxxxxxxxx",
    "************",
    "changeme",
    "os.environ[",
    "{word}.{other}",
    "get{Word}{Other}()",
    "{word}_{other}",
]
_IDENTIFIERS = [
    "{word}{Other}{Word}{small}",
    "{Word}{Other}{Name}",
    "{word}_{other}_v{small}",
    "{word}/{other}/{small}/{name}",
    "{name}-{word}-{small}-{other}",
    "{name}{Name}",
    "{name}{other}",
    "{digits}",
]

# Templates for the text that precedes a value.
_CREDENTIAL_CONTEXTS = [
    'api_key = "',
    "password=",
    "DB_PASSWORD: ",
    '"client_secret": "',
    "Authorization: Bearer ",
    "export ACCESS_TOKEN='",
    "the password is ",
    "https://service.test/v1?token=",
]
_PASSWORD_CONTEXTS = ["password=", "DB_PASSWORD: ", 'passwd = "']
_MENTION_CONTEXTS = [
    "the key ",
    "a secret ",
    "each token ",
    "the key is ",
    "{name} key ",
]
_BENIGN_CONTEXTS = [
    "commit ",
    "sha256: ",
    'checksum = "',
    '"request_id": "',
    "ETag: ",
    "order ",
    "integrity=",
]
_URL_CONTEXTS = [
    "https://media.test/watch?v=",
    "https://files.",
    "data:image/png;base64,",
]
_PROSE_CONTEXTS = [
    "",
    "\n",
    "and then ",
    "see ",
    "{word} {other} ",
    "{name}, ",
    "{word} = ",
    "Note: ",
]
_GENERIC_PATHS = [
    "",
    "",
    "crawl",
    "src/{word}.py",
    "notes.txt",
    ".env",
    "deploy/{word}.yaml",
]
_SAMPLE_PATHS = [
    "tests/test_{word}.py",
    "docs/{word}.md",
    "examples/{word}.js",
    "package-lock.json",
]

# Each scenario is (is_secret, value templates, left context templates, path templates).
SCENARIOS = [
    (True, _RANDOM_STRINGS, _CREDENTIAL_CONTEXTS, _GENERIC_PATHS),
    (True, _DIGESTS, _CREDENTIAL_CONTEXTS, _GENERIC_PATHS + _SAMPLE_PATHS),
    (True, _PASSWORDS, _CREDENTIAL_CONTEXTS, _GENERIC_PATHS),
    (True, _PROVIDER_TOKENS, _PROSE_CONTEXTS, _GENERIC_PATHS),
    (
        True,
        _PROVIDER_TOKENS,
        _CREDENTIAL_CONTEXTS + _BENIGN_CONTEXTS + _URL_CONTEXTS,
        _GENERIC_PATHS + _SAMPLE_PATHS,
    ),
    (True, ["{alnum}"], _PROSE_CONTEXTS, _GENERIC_PATHS),
    (
        True,
        ["{short}@db.test/{word}"],
        ["postgres://{word}:", "redis://:"],
        _GENERIC_PATHS,
    ),
    (
        False,
        _RANDOM_STRINGS,
        _BENIGN_CONTEXTS + _URL_CONTEXTS,
        _GENERIC_PATHS + _SAMPLE_PATHS,
    ),
    (False, _DIGESTS, _PROSE_CONTEXTS, _GENERIC_PATHS),
    (
        False,
        ["{alnum}", "{base64}", "{blob}"],
        _PROSE_CONTEXTS + _URL_CONTEXTS,
        _SAMPLE_PATHS,
    ),
    (
        False,
        _PASSWORDS,
        ["dummy password=", "example token: ", "fake_secret = '"],
        _SAMPLE_PATHS,
    ),
    (False, _PLACEHOLDERS, _CREDENTIAL_CONTEXTS, _GENERIC_PATHS + _SAMPLE_PATHS),
    (
        False,
        _IDENTIFIERS,
        _PROSE_CONTEXTS + _BENIGN_CONTEXTS,
        _GENERIC_PATHS + _SAMPLE_PATHS,
    ),
    (False, _IDENTIFIERS + _PASSWORDS, _PROSE_CONTEXTS + _URL_CONTEXTS, _GENERIC_PATHS),
    (True, _SHORT_PASSWORDS, _CREDENTIAL_CONTEXTS + ["--password "], _GENERIC_PATHS),
    (True, _SHORT_PASSWORDS + ["{name}", "{Name}"], _PASSWORD_CONTEXTS, _GENERIC_PATHS),
    (
        False,
        _WORDS,
        _MENTION_CONTEXTS + ["the password is ", "your password ", "the bearer "],
        _GENERIC_PATHS,
    ),
    (
        False,
        _WORDS + _LITERALS + ["{small}", "{WORD}", "{stem}###"],
        _MENTION_CONTEXTS,
        _GENERIC_PATHS,
    ),
    (
        False,
        _LITERALS,
        _CREDENTIAL_CONTEXTS + _PASSWORD_CONTEXTS,
        _GENERIC_PATHS + _SAMPLE_PATHS,
    ),
]

# Words outside the dictionary of common code terms.
_OTHER_WORDS = "bramble falcon granite harbour juniper lantern meadow quartz saffron willow".split()


def generate_synthetic_findings(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Generate training findings with `value`, `before`, `after`, `path` and `is_secret` columns."""
    labels, values, contexts, paths = zip(*SCENARIOS)
    scenario_index = (F.col("id") % len(SCENARIOS)).cast("int")

    def pick_template(
        field: str, templates_by_scenario: tuple[list[str], ...]
    ) -> Column:
        options = F.split(
            F.lit(["\t".join(group) for group in templates_by_scenario])[
                scenario_index
            ],
            "\t",
        )
        return _random_choice(options, field, seed)

    templates = F.array(
        pick_template("value", values),
        pick_template("before", contexts),
        pick_template("path", paths),
    )
    rendered = reduce(
        lambda acc, item: F.replace(acc, F.lit(f"{{{item[0]}}}"), item[1]),
        _random_parts(seed).items(),
        F.array_join(templates, "\t"),
    )
    examples_df = spark.range(
        len(SCENARIOS) * EXAMPLES_PER_SCENARIO, numPartitions=1
    ).select(
        F.split(rendered, "\t").alias("parts"),
        F.lit(list(labels))[scenario_index].alias("is_secret"),
    )
    return examples_df.selectExpr(
        "parts[0] AS value",
        "parts[1] AS before",
        "'' AS after",
        "parts[2] AS path",
        "is_secret",
    )


def _random_choice(options: Column, salt: str, seed: int) -> Column:
    return options[F.pmod(F.hash("id", F.lit(f"{salt} {seed}")), F.size(options))]


def _random_parts(seed: int) -> dict[str, Column]:
    def randint_expr(salt: str, low: int, high: int) -> str:
        return f"{low} + pmod(hash(id, '{salt} {seed}'), {high - low + 1})"

    def pick_word(words: list[str], salt: str) -> Column:
        return _random_choice(F.split(F.lit(" ".join(words)), " "), salt, seed)

    hex_expr = f"sha2(concat(id, ' {seed}'), 512)"
    base64_expr = f"base64(unhex(left({hex_expr}, 108)))"
    alnum_expr = f"translate({base64_expr}, '+/', '')"
    uuid_regex_args = "'(.{8})(.{4})(.{4})(.{4})(.{12}).*', '$1-$2-$3-$4-$5'"
    part_exprs = {
        "hex": f"left({hex_expr}, {randint_expr('hex', 16, 64)})",
        "HEX": f"upper(left({hex_expr}, {randint_expr('hex', 16, 64)}))",
        "shorthex": f"left({hex_expr}, {randint_expr('hex', 8, 20)})",
        "uuid": f"regexp_replace({hex_expr}, {uuid_regex_args})",
        "alnum": f"left({alnum_expr}, {randint_expr('alnum', 24, 48)})",
        "short": f"left({alnum_expr}, {randint_expr('alnum', 8, 15)})",
        "tiny": f"left({alnum_expr}, {randint_expr('alnum', 3, 6)})",
        "stem": f"left(regexp_replace({alnum_expr}, '[^a-z]', ''), {randint_expr('stem', 1, 9)})",
        "digit": f"string({randint_expr('digit', 0, 9)})",
        "pin": f"string({randint_expr('pin', 1000, 999_999)})",
        "caps": f"upper(left({alnum_expr}, 16))",
        "base64": f"concat(left({base64_expr}, {randint_expr('base64', 22, 64)}), '=')",
        "blob": f"repeat({base64_expr}, {randint_expr('blob', 2, 20)})",
        "digits": f"left(translate({hex_expr}, 'abcdef', ''), {randint_expr('digits', 10, 24)})",
        "small": f"string({randint_expr('small', 1, 2030)})",
    }
    words = {
        "word": pick_word(DICTIONARY, "word"),
        "other": pick_word(DICTIONARY, "other"),
        "name": pick_word(_OTHER_WORDS, "name"),
    }
    return (
        {name: F.expr(sql) for name, sql in part_exprs.items()}
        | words
        | {name.title(): F.initcap(word) for name, word in words.items()}
        | {"WORD": F.upper(words["word"])}
    )
