"""Secrets in texts, found by shape and confirmed by a random forest."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.frames import numbered
from shelfwise.session import written

CONTEXT = 48  # characters kept before and after a candidate

# Words that name a secret when they stand before it.
SECRET_NAMES = ("token", "secret", "password", "passwd", "pwd", "api_key", "apikey", "api-key",
                "access_key", "private_key", "credential", "auth", "bearer")
# What a secret is assigned to: a name, a sign and perhaps a quote. The first two checks are cheap and fail fast.
ASSIGNED = (r"(?<=[:=>\s\"'])(?<=[:=]>?\s{0,3}[\"']?)"
            rf"(?<=(?i:{'|'.join(SECRET_NAMES)})[\"']?\s{{0,3}}[:=]{{1,2}}>?\s{{0,3}}[\"']?)")
# All up to the closing quote, or else up to the next space without punctuation marks at the end.
ANY_VALUE = (r"(?:(?<=\")[^\"\n]+(?:(?<=\\)\"[^\"\n]+)*(?=\")|(?<=')[^'\n]+(?:(?<=\\)'[^'\n]+)*(?=')"
             r"|[^\s\"']*[^\s\"'.,;:)\]}>])")
# Characters that keys and tokens are made of, and the shortest run worth a look whatever stands before it.
CORE, SHORTEST = r"A-Za-z0-9+/_\-", 16
KEY = rf"(?<![{CORE}])(?=[{CORE}]{{{SHORTEST}}})(?=[{CORE}]*[0-9])[{CORE}]+"
CANDIDATE = rf"(?=[^\s=:>\"']){ASSIGNED}{ANY_VALUE}|{KEY}"

# Words that name a harmless value of the same shape.
HARMLESS_NAMES = ("sha1", "sha256", "md5", "commit", "checksum", "digest", "hash", "revision", "uuid",
                  "guid", "isbn", "order", "invoice", "card", "phone", "id")
# How the keys of some services begin; such a value is a secret wherever it stands.
KNOWN_KEY = (r"^(?:(?:AKIA|ASIA)[A-Z0-9]{16}$|gh[pousr]_[A-Za-z0-9]{36}|github_pat_\w{22}|glpat-[\w-]{20}"
             r"|xox[abprs]-[\w-]{10}|sk_live_\w{16}|AIza[\w-]{35}$)")
# Frequent parts of identifiers, file names and placeholders, which keys don't hold.
DICTIONARY = ("access", "account", "admin", "block", "bool", "build", "change", "class", "client", "config",
              "content", "count", "data", "date", "default", "dist", "document", "environ", "example", "false",
              "field", "file", "first", "function", "getenv", "group", "header", "here", "http", "image", "index",
              "item", "key", "label", "last", "lib", "library", "list", "local", "module", "name", "none", "null",
              "number", "object", "optional", "order", "package", "page", "part", "password", "path", "python",
              "read", "report", "request", "required", "result", "sample", "secret", "self", "server", "service",
              "size", "source", "static", "string", "style", "system", "table", "test", "text", "time", "title",
              "token", "true", "type", "undefined", "update", "user", "usr", "value", "version", "view", "width",
              "word", "your")

FEATURES = ("length", "digit_share", "upper_share", "vowel_share", "changes", "distinct_share", "dictionary_share",
            "slashes", "code_signs", "in_path", "assigned", "quoted", "secret_word", "harmless_word", "known_key")


def _values(text: str) -> Column:
    """All candidates of a text; they stand between the pieces that a split at CANDIDATE gives."""
    return F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))


def candidates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, copy, part, start, value, before, after) of each value that may be a secret.

    A candidate is whatever is assigned to a name for secrets, or a whole run
    of at least 16 letters, digits and ``+/_-`` with a digit in it. start counts
    characters from 0, ``part`` the candidates of a text; copy is a hash of the
    text. NULL and empty texts have none, repeated rows have theirs each time. The
    work grows in proportion to a text's length.
    """
    cut = (docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("copy"), F.col(text).alias("text"),
                       F.split(text, CANDIDATE, -1).alias("gaps"), F.monotonically_increasing_id().alias("row"))
           .filter(F.size("gaps") > 1)
           .select("row", "key", "copy", "gaps", _values("text").alias("values")))

    def finding(value: Column, i: Column) -> Column:
        earlier = F.when(i > 0, F.col("values")[F.greatest(i - 1, F.lit(0))]).otherwise("")
        gap = F.col("gaps")[i]
        return F.struct((F.length(gap) + F.length(value)).alias("size"), value.alias("value"),
                        F.right(F.concat(earlier, gap), F.lit(CONTEXT)).alias("before"),
                        F.substring(F.col("gaps")[i + 1], 1, CONTEXT).alias("after"))

    so_far = Window.partitionBy("row").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    return (cut.select("row", "key", "copy", F.posexplode(F.transform("values", finding)).alias("part", "found"))
            .select("key", "copy", "part", (F.sum("found.size").over(so_far) - F.length("found.value")).alias("start"),
                    "found.value", "found.before", "found.after"))


def _named(names: str) -> Column:
    """Whether a pattern of names matches the last word before a candidate, signs aside."""
    return F.lower("before").rlike(rf"(?:{names})[\"']?[\s:=>]*[\"']?$")


def with_features(found: DataFrame) -> DataFrame:
    """Candidates with FEATURES as numbers: their make-up, dictionary coverage, path and neighbours."""
    size = F.length("value")

    def share(pattern: str) -> Column:
        return F.regexp_count("value", F.lit(pattern)) / size

    # Names for secrets may end a longer one, as in dbPassword. Names for harmless values are whole parts of one.
    secret_word = _named(rf"(?:{'|'.join(SECRET_NAMES)})(?:[_-]?id)?")
    harmless_word = _named(rf"(?<![a-z0-9])(?:{'|'.join(HARMLESS_NAMES)})")
    words = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    features = {
        "length": size,
        "digit_share": share("[0-9]"),
        "upper_share": share("[A-Z]"),
        "vowel_share": share("[aeiouAEIOU]"),
        "changes": share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])"),
        "distinct_share": F.size(F.array_distinct(F.split("value", ""))) / size,
        "dictionary_share": 1 - F.length(F.regexp_replace(F.lower("value"), words, "")) / size,
        "slashes": share("[/_-]"),
        "code_signs": share(r"[(){}<>\[\]$]"),
        "in_path": F.col("before").rlike(r"[/\\.][^\s:=\"']*$") | F.col("after").rlike(r"^(?:\.[a-z]{2,4}\b|[\\?&])"),
        "assigned": F.col("before").rlike(r"[:=]>?\s*[\"']?$"),
        "quoted": F.col("before").rlike("[\"']$"),
        "secret_word": secret_word,
        "harmless_word": harmless_word & ~secret_word,
        "known_key": F.col("value").rlike(KNOWN_KEY),
    }
    return found.select("*", *[f.cast("double").alias(name) for name, f in features.items()])


def labelled_examples(spark: SparkSession, rows: int = 12_000) -> DataFrame:
    """(value, before, after, label): made-up secrets (1) and values that only look like one (0).

    They follow how secrets and their lookalikes are written in code, settings
    and prose: names and signs before them, random keys, passwords and
    passphrases against placeholders, expressions, paths, digests and numbers.
    All are derived from the row number by hashes, so every run learns the same.
    """
    def pick(salt: str, *options: str | int) -> Column:
        return F.array(*map(F.lit, options))[F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(options))).cast("int")]

    def hexes(salt: str) -> Column:
        return F.sha2(F.concat("id", F.lit(salt)), 256)

    def cut(value: Column, *sizes: int) -> Column:
        return F.left(value, pick("size", *sizes))

    def spoken(salt: str) -> Column:
        return cut(F.translate(hexes(salt), "0123456789abcdef", "baceduferigolamo"), 4, 5, 6, 7, 8)

    mixed = F.translate(F.base64(F.unhex(F.sha2(F.concat("id", F.lit("m")), 512))), "+/=", "xY")
    digits = F.translate(hexes("d"), "abcdef", "012345")
    sign = pick("sign", "!", "#", "$", "&", "-", "_", ".", " ")
    password = F.concat(F.initcap(spoken("p")), cut(digits, 1, 2, 3), sign, pick("end", "", "x", "Q", "7", "!"))
    phrase = F.concat(spoken("p"), sign, spoken("q"), pick("more", "", "-", "_"), pick("last", "", "moon", "tiger"))
    joint = pick("joint", "-", "_", "/")
    words = F.concat(pick("a", *DICTIONARY), joint, pick("b", *DICTIONARY), joint, pick("c", *DICTIONARY))
    quoted = pick("quote", ' = "', '="', ': "', "='", '": "', "': '")
    bare = pick("bare", " = ", "=", ": ", ":")
    secret_name = F.concat(pick("prefix", "", "db_", "my ", "the ", "app."), pick("name", *SECRET_NAMES))
    harmless_name = F.concat(pick("prefix", "", "the ", "see "), pick("name", *HARMLESS_NAMES))
    prose = pick("prose", "we got ", "use \"", "and then ", "(", "it is ")
    placeholder = pick("placeholder", "string", "str", "none", "null", "true", "false", "required", "password", "text",
                       "your-token-here", "example", "changeme", "secret", "value", "optional", "undefined", "token")
    expression = F.concat(pick("call", "get_", "os.environ[", "${", "<", "self.", "read("), pick("of", *DICTIONARY),
                          pick("close", "()", "]", "}", ">", ")"))
    path = F.concat(pick("root", "/usr/lib/", "/static/", "docs/", "src/", "/home/user/"), words, F.lit("-"),
                    cut(digits, 1, 2, 4), pick("tail", "", "/index", "-small"))
    known = F.when(F.col("id") % 2 == 0, F.concat(F.lit("AKIA"), F.left(F.upper(mixed), F.lit(16)))).otherwise(
        F.concat(F.lit("ghp_"), F.left(mixed, F.lit(36))))
    cased = F.when(F.col("id") % 3 == 0, F.upper(hexes("h"))).otherwise(hexes("h"))
    made = (
        (1, F.concat(secret_name, quoted), cut(mixed, 12, 20, 32, 40, 64)),
        (1, F.concat(secret_name, bare), cut(mixed, 16, 24, 32)),
        (1, F.concat(secret_name, quoted), cut(cased, 32, 40, 64)),
        (1, F.concat(secret_name, bare), cut(cased, 32, 40)),
        (1, F.concat(secret_name, quoted), password), (1, F.concat(secret_name, bare), F.translate(password, " ", "+")),
        (1, F.concat(secret_name, quoted), phrase), (1, F.concat(secret_name, bare), F.translate(phrase, " ", "-")),
        (1, prose, cut(mixed, 20, 32, 40)), (1, F.concat(harmless_name, bare), known), (1, prose, known),
        (0, F.concat(secret_name, quoted), placeholder), (0, F.concat(secret_name, bare), placeholder),
        (0, F.concat(secret_name, bare), expression), (0, F.concat(secret_name, bare), path),
        (0, F.concat(harmless_name, pick("bare", " ", ": ", "=")), cut(cased, 32, 40, 64)),
        (0, F.concat(harmless_name, quoted), cut(mixed, 16, 22)),
        (0, F.concat(harmless_name, F.lit(" ")), cut(digits, 16, 20)),
        (0, prose, cut(digits, 16, 18, 24, 30)), (0, prose, path),
        (0, prose, F.concat(words, F.lit("-"), cut(digits, 1, 2, 4))))
    recipe = F.array(*[F.struct(F.lit(float(label)).alias("label"), before.alias("before"), value.alias("value"))
                       for label, before, value in made])[(F.col("id") % len(made)).cast("int")]
    after = F.when(F.col("made.before").rlike("\"$"), F.lit("\" ")).when(
        F.col("made.before").rlike("'$"), F.lit("' ")).otherwise(" and")
    return spark.range(rows).select("id", recipe.alias("made")).select(
        "made.value", "made.before", after.alias("after"), "made.label")


def find_secrets(spark: SparkSession, docs: DataFrame, labelled: DataFrame | None = None,
                 training_rows: int = 20_000, threshold: float = 0.5, text: str = "text",
                 key: str = "doc_id") -> DataFrame:
    """(key, copy, part, start, value, before, after, probability, is_secret) of each candidate.

    A random forest tells secrets from values that only look like one, by their
    length and make-up, the words in them, paths and neighbouring words. It
    learns from ``labelled`` findings (value, before, after, label), of each
    label at most ``training_rows`` distinct ones chosen by a hash, or else from
    ``labelled_examples``. Both labels must occur. Nothing that it judges is
    used to train it.

    NULL and empty texts have no findings. Rows that repeat have theirs each time.
    """
    known = labelled_examples(spark) if labelled is None else labelled
    known = known.select("value", "before", "after", F.col("label").cast("double").alias("label")).distinct()
    order = F.xxhash64("value", "before", "after")
    train = written(spark, with_features(known.filter("label = 1").orderBy(order).limit(training_rows).unionByName(
        known.filter("label = 0").orderBy(order).limit(training_rows))), "findings")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = RandomForestClassifier(numTrees=40, maxDepth=10, seed=11).fit(vectors.transform(train))
    found = written(spark, candidates(docs, text, key), "candidates")
    scored = model.transform(vectors.transform(with_features(found)))
    return scored.select(*found.columns, vector_to_array("probability")[1].alias("probability")).withColumn(
        "is_secret", F.col("probability") >= threshold)


def redact_secrets(spark: SparkSession, docs: DataFrame, mark: str = "[SECRET]",
                   text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """``docs`` with each secret in the text replaced by ``mark``; other texts stay as they are.

    NULL texts stay NULL. Rows with a NULL key are scanned and cleaned too.
    """
    rows, (body, own) = numbered(docs, text, key)
    # All verdicts of a text in order, so that each is found by its place.
    secrets = (find_secrets(spark, rows, text=body, key=own, **options)
               .groupBy(F.col("key").alias("_key"), F.col("copy").alias("_copy"))
               .agg(F.sort_array(F.collect_set(F.struct("part", "is_secret"))).alias("_parts"))
               .filter(F.exists("_parts", lambda p: p.is_secret))
               .withColumn("_parts", F.transform("_parts", lambda p: p.is_secret)))
    same = F.col(own).eqNullSafe(F.col("_key")) & (F.xxhash64(body) == F.col("_copy"))
    kept = F.transform(_values(body), lambda v, i: F.when(F.col("_parts")[i], F.lit(mark)).otherwise(v))
    clean = F.array_join(F.zip_with(F.split(body, CANDIDATE, -1), kept,
                                    lambda gap, v: F.concat(gap, F.coalesce(v, F.lit("")))), "")
    return (rows.join(secrets, same, "left")
            .withColumn(body, F.when(F.col("_parts").isNull(), F.col(body)).otherwise(clean))
            .select(*rows.columns).toDF(*docs.columns))
