"""Generate labelled training samples for a `SecretModel` from an unlabelled corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    initcap,
    inline,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    reverse,
    right,
    sha2,
    split,
    struct,
    translate,
    unhex,
    upper,
    xxhash64,
)

from starloom.llm.secrets import RULES
from starloom.llm.tasks import stage, text_or_empty

# Common words in source code and configuration identifiers.
CODE_WORDS = """
    abstract access account action adapter address application array assets attribute
    authentication background balance buffer builder button cache callback change check class client
    column command component config configuration connection container content context controller
    count create current customer data database default definition delete development directory
    display document download element enabled environment error event exception execute factory
    field file filter format function get group handler header http image index initialize input
    instance interface internal item json library limit list listener load local manager mapping max
    message method module name network node null number object operation option order output package
    parameter parse path payment pointer process production profile property provider public query
    queue read release request resource response result retry schema script security server service
    session set settings size source start state static status storage stream string system table
    test thread timeout token transaction type update user utils validate value version view window
""".split()


def build_training_samples(
    docs: DataFrame,
    *,
    text_column: str = "text",
    sample_docs: int = 1_000,
    max_phrases: int = 10_000,
) -> DataFrame:
    """Build ``sample`` and ``is_random`` rows from about ``sample_docs`` hash-sampled documents.

    Negative samples come from up to ``max_phrases`` three-word phrases: the phrases themselves,
    plus identifiers in common naming styles built from them and from `CODE_WORDS`. Positive
    (random) samples are up to ``max_phrases`` secrets matched by the regex rules, plus digests
    encoded in typical key alphabets.
    """
    texts = docs.select(text_or_empty(text_column).alias("text"))
    is_sampled = pmod(xxhash64("text"), lit(docs.count() + 1)) < sample_docs
    texts = stage(texts.where(is_sampled).distinct())

    def sample_distinct(values: Column) -> DataFrame:
        distinct_values = texts.select(explode(values).alias("value")).distinct()
        return distinct_values.orderBy(xxhash64("value"), "value").limit(max_phrases)

    secrets = concat(*[regexp_extract_all("text", lit(rule.pattern)) for rule in RULES])
    phrases = sample_distinct(
        regexp_extract_all("text", lit(r"\b(\p{L}+ \p{L}+ \p{L}+)\b"))
    )
    phrase = col("value")
    vocabulary = split(lit(" ".join(CODE_WORDS)), " ")
    word_indices = [
        pmod(F.hash(phrase, lit(i)), lit(len(CODE_WORDS))) for i in range(3)
    ]
    code_phrase = concat_ws(" ", *[vocabulary[index] for index in word_indices])
    negatives = [
        phrase,
        *_generate_identifiers(phrase),
        *_generate_identifiers(code_phrase),
    ]
    labelled = [_label_sample(sample, False) for sample in negatives]
    labelled += [
        _label_sample(sample, True) for sample in _generate_random_strings(phrase)
    ]
    secret_samples = sample_distinct(secrets).select(phrase, lit(True))
    return phrases.select(inline(array(*labelled))).union(secret_samples)


def _label_sample(sample: Column, is_random: bool) -> Column:
    return struct(sample.alias("sample"), lit(is_random).alias("is_random"))


def _generate_identifiers(phrase: Column) -> list[Column]:
    number = pmod(F.hash(phrase), lit(10_000)).cast("string")
    return [
        translate(initcap(phrase), " ", ""),
        translate(lower(phrase), " ", "_"),
        translate(upper(phrase), " ", "_"),
        concat_ws(
            "-", translate(lower(phrase), " ", "-"), number, right(number, lit(2))
        ),
        concat_ws("/", number, translate(phrase, " ", "/")),
    ]


def _generate_random_strings(seed: Column) -> list[Column]:
    digest = sha2(seed, 256)
    base64 = left(F.base64(unhex(digest)), lit(42))
    alphanumeric = translate(base64, "+/", "")
    return [
        left(digest, lit(24)),
        base64,
        translate(reverse(base64), "+/", "-_"),
        upper(left(alphanumeric, lit(20))),
        lower(right(alphanumeric, lit(20))),
    ]
