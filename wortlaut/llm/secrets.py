"""Secret scan: candidate strings by pattern, false positives removed by a random forest.

Patterns find every string that could be a credential; most are checksums, identifiers or
plain words.  The forest looks at a candidate's length, the transitions between its character
kinds, how much of it dictionary words cover, the path it was found in and the words before it.
It is trained on labelled findings.  Everything here runs as Spark expressions.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wortlaut.operators.joins import join_small
from wortlaut.session import ROW_KEY, materialize, with_row_key

TRAINING_FINDINGS = 6_000
MASK = "[SECRET]"

# A candidate is the value behind a credential's name, whatever stands before the name (DB_PASSWORD,
# client_secret): up to the closing quote, or without quotes six characters or fewer with a digit; the
# password in an address (scheme://user:password@host); or any string of 16 and more characters with a
# digit or in a key format, which may lack one.
# Each run of characters is entered at its start only, so the time grows with the text's length.
_RUN = "[a-z0-9_+/=.-]"
SECRET_NAMES = ["password", "passwd", "pwd", "secret", "token", "api[_-]?key", "access[_-]?key", "passwort", "kennwort",
                "wachtwoord", "contraseña", "senha", "mot de passe", "[Пп]ароль", "密码", "パスワード"]
_NAMED = _RUN + rf"*?(?:{'|'.join(SECRET_NAMES)})[\"']?\s{{0,3}}[:=：]\s{{0,3}}"
_VALUE = r"""(?:"[^"\r\n]++(?=")|'[^'\r\n]++(?=')|["']?(?=[^\s"']{6}|[^\s"'0-9]*[0-9])[^\s"']++)"""
_ADDRESS = r"(?<=:)//[^\s/:@\"']*+:"
_KEY_FORMATS = r"(?-i:A[KS]IA[A-Z]{16}|gh[pousr]_[A-Za-z]{36})"
CANDIDATE = (rf"(?i)(?<!{_RUN})(?:{_NAMED}{_VALUE}|{_ADDRESS}[^\s/@\"']++(?=@)"
             rf"|(?={_RUN}{{16}})(?=[a-z_+/=.-]*+[0-9]|{_RUN}*?{_KEY_FORMATS}){_RUN}++)")
_BEFORE_VALUE = rf"(?i)^(?:{_NAMED}[\"']?|//[^\s/:@\"']*+:)(?=.)"
SECRET_WORDS = ["password", "passwd", "pwd", "secret", "token", "apikey", "api", "key", "credential", "auth",
                "bearer", "private", "login", "passwort", "kennwort", "wachtwoord", "contraseña", "senha", "passe",
                "пароль", "密码", "パスワード"]
HARMLESS_WORDS = ["commit", "sha", "md", "checksum", "digest", "hash", "uuid", "id", "revision", "etag",
                  "integrity", "version", "call", "phone", "order", "invoice", "file", "url"]
PLACEHOLDER = r"(?i)(your|example|changeme|placeholder|dummy|sample|x{4,}|\*{3,}|0{6,}|12345)"
TEST_PATHS = r"(?i)(^|[/_.-])(tests?|examples?|fixtures?|docs?|samples?|mocks?|lock)([/_.-]|$)"
FEATURES = ["length", "runs", "letter_digit", "digits", "capitals", "symbols", "is_hex", "placeholder",
            "covered", "test_path", "assigned", "in_address", "secret_words", "harmless_words"]


def candidates(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, path, nth, value, before`` for each candidate string of each whole text.

    ``path`` names the column that tells where a text comes from; ``before`` is the text in
    front of the value.
    """
    found = (docs.select(F.col("doc_id"), F.col(path).cast("string").alias("path"), "text",
                         F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found"))
             .where(F.size("found") > 0))
    pairs = F.arrays_zip(F.col("found").alias("match"), F.split("text", CANDIDATE).alias("gap"))
    name = F.regexp_extract("match", _BEFORE_VALUE, 0)
    return (found.select("doc_id", "path", F.posexplode(pairs).alias("nth", "pair"))
            .where("pair.match is not null")
            .select("doc_id", "path", "nth", F.col("pair.match").alias("match"), F.col("pair.gap").alias("gap"))
            .select("doc_id", "path", "nth", F.substr("match", F.length(name) + 1).alias("value"),
                    F.concat(F.right("gap", F.lit(60)), name).alias("before")))


def read_dictionary(spark: SparkSession, vocabulary: str | None = None) -> DataFrame:
    """``word``: the pieces of four and more letters of a public rank file, lower case."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    piece = F.lower(F.trim(F.unbase64(F.split_part("value", F.lit(" "), F.lit(1))).cast("string")))
    return (spark.read.text(path if "://" in path else f"file://{path}").select(piece.alias("word"))
            .where("word rlike '^[a-z]{4,}$'").distinct())


def describe(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``findings`` (``path, value, before`` and others) with the forest's features."""
    value = F.col("value")
    runs = value
    for kind, letter in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0"), ("[^a-zA-Z0-9]+", "-")):
        runs = F.regexp_replace(runs, kind, letter)
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    near = F.split(F.lower(F.right("before", F.lit(40))), r"[^\p{L}]+")
    told = lambda words: F.size(F.array_intersect(near, F.array(*map(F.lit, words)))).cast("double")
    length = F.greatest(F.length(value), F.lit(1))

    words = (findings.select("value").distinct()
             .select("value", F.explode(F.regexp_extract_all(F.lower(value), F.lit("[a-z]{4,}"), F.lit(0))).alias("word")))
    covered = (words.join(F.broadcast(dictionary), "word").groupBy("value")
               .agg(F.sum(F.length("word")).alias("covered_chars")).withColumnRenamed("value", "known_value"))
    return (findings.join(covered, value.eqNullSafe(F.col("known_value")), "left").drop("known_value")
            .withColumns({
                "length": F.length(value).cast("double"), "runs": F.length(runs) / length,
                "letter_digit": count(runs, "[aA]0|0[aA]") / length, "digits": count(value, "[0-9]") / length,
                "capitals": count(value, "[A-Z]") / length, "symbols": count(value, "[^a-zA-Z0-9]") / length,
                "is_hex": value.rlike("(?i)^[0-9a-f]+$").cast("double"),
                "placeholder": value.rlike(PLACEHOLDER).cast("double"),
                "covered": F.coalesce("covered_chars", F.lit(0)) / length,
                "test_path": F.coalesce(F.col("path").rlike(TEST_PATHS), F.lit(False)).cast("double"),
                "assigned": F.col("before").rlike("[:=：]\\s*[\"']?$").cast("double"),
                "in_address": F.col("before").rlike(r"//[^\s/:@]*:$").cast("double"),
                "secret_words": told(SECRET_WORDS), "harmless_words": told(HARMLESS_WORDS)}).drop("covered_chars"))


def starter_findings(spark: SparkSession, rows: int = TRAINING_FINDINGS) -> DataFrame:
    """Labelled findings for a scan without reviewed ones: ``path, value, before, label``.

    All values are made up from hashes.  They follow public key formats (label 1) and the usual
    false positives: checksums, identifiers, long numbers, host names, placeholders, test data.
    """
    text = F.col("id").cast("string")
    hexes = F.sha2(text, 256)
    letters = F.regexp_replace(F.base64(F.unhex(hexes)), "[+/=]", "x")
    cut = lambda column, size: F.substring(column, 1, size)
    pick = lambda *words: F.get(F.array(*map(F.lit, words)), F.pmod(F.xxhash64("id"), F.lit(len(words))).cast("int"))
    word = pick("report", "station", "garden", "winter", "people", "market", "letter", "window")
    other = F.get(F.array(*map(F.lit, ["river", "silver", "morning", "paper"])), F.pmod(F.hash("id"), F.lit(4)))
    password = pick("password", "pwd", "Passwort", "contraseña", "DB_PASSWORD", "passwd")
    quoted = F.concat(pick("token", "secret", "api_key", "auth_token", "password", "access_key"), pick(' = "', ": ", '="'))
    uuid = F.concat_ws("-", cut(hexes, 8), F.substring(hexes, 9, 4), F.substring(hexes, 13, 4),
                       F.substring(hexes, 17, 4), F.substring(hexes, 21, 12))
    kinds = [  # value, text before, path, label
        (cut(hexes, 40), quoted, "src/app", 1), (cut(hexes, 32), quoted, "web", 1),
        (F.upper(cut(hexes, 40)), F.upper(quoted), "web", 1), (cut(letters, 40), quoted, "config", 1),
        (F.concat(F.lit("AKIA"), cut(F.upper(letters), 16)), F.concat(word, F.lit(" ")), "src/app", 1),
        (F.concat(F.lit("ghp_"), cut(letters, 36)), F.concat(word, F.lit(" ")), "web", 1),
        (cut(letters, 12), F.concat(pick("password", "pwd"), F.lit(' = "')), "config", 1),
        (F.concat(cut(F.lower(letters), 2), F.pmod("id", F.lit(90))), F.concat(password, pick("=", ": ")), "config", 1),
        (F.concat(F.initcap(cut(letters, 9)), F.pmod("id", F.lit(90))), F.concat(password, pick(": ", ' = "')), "web", 1),
        (F.concat_ws(" ", word, pick("on", "my", "old"), other), F.concat(password, pick(' = "', ': "')), "web", 1),
        (F.concat(cut(letters, 8), F.pmod("id", F.lit(90))), F.concat(pick("postgres", "https", "amqp"), F.lit("://"), word, F.lit(":")), "web", 1),
        (cut(hexes, 40), F.concat(pick("commit", "revision", "sha1"), F.lit(" ")), "src/app", 0),
        (hexes, pick("sha256:", "checksum: ", "integrity "), "web", 0), (uuid, pick("id: ", "uuid ", "request "), "web", 0),
        (F.lpad(F.abs(F.xxhash64("id")).cast("string"), 16, "4").substr(1, 16), F.concat(word, F.lit(" ")), "web", 0),
        (F.concat(F.lit("mail"), F.pmod("id", F.lit(10)), F.lit("."), word, F.lit(".example.com")),
         F.concat(word, F.lit("@")), "web", 0),
        (F.concat_ws("-", word, F.pmod("id", F.lit(2000)), pick("reviews", "edition", "article"), word), F.lit("see "), "web", 0),
        (pick("your_api_key_here_1", "changeme", "xxxxxxxxxxxx", "example-token-123"), quoted, "web", 0),
        (F.concat(word, pick("", "s", "ing")), quoted, "web", 0), (cut(hexes, 40), quoted, "tests/fixtures", 0)]
    made = F.array(*[F.struct(F.lit(path).alias("path"), value.alias("value"), before.alias("before"),
                              F.lit(float(label)).alias("label")) for value, before, path, label in kinds])
    return spark.range(rows).select(F.get(made, F.pmod("id", F.lit(len(kinds))).cast("int")).alias("f")).select("f.*")


def fit(findings: DataFrame, dictionary: DataFrame, rows: int = TRAINING_FINDINGS) -> PipelineModel:
    """Train the forest on at most ``rows`` labelled findings (``label`` 1: a real secret)."""
    described = materialize(describe(findings.where("value is not null and label is not null").limit(rows),
                                     dictionary).select(*FEATURES, "label"), "findings")
    forest = RandomForestClassifier(numTrees=30, maxDepth=8, seed=7, featuresCol="features", labelCol="label")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
                            forest]).fit(described)


def scan(docs: DataFrame, model: PipelineModel, dictionary: DataFrame, path: str = "source",
         min_probability: float = 0.5) -> DataFrame:
    """Secrets in ``docs``: ``doc_id, nth, path, value, probability``.

    ``nth`` numbers a text's candidates from 0.  Whole texts are scanned; null and empty texts
    have no findings; a null path counts as an ordinary one; repeated rows give repeated findings.
    """
    found = materialize(candidates(docs, path), "secret-candidates")
    scored = model.transform(describe(found, dictionary))
    return (scored.withColumn("probability", F.get(vector_to_array("probability"), F.lit(1)))
            .where(F.col("probability") >= min_probability).select("doc_id", "nth", "path", "value", "probability"))


def mask(docs: DataFrame, secrets: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with every found secret replaced by a mark; all rows and columns stay.

    A value is masked wherever it stands in its text, but not inside a longer word.
    ``key`` names the column of ``docs`` that the ``doc_id`` of ``secrets`` refers to.
    """
    longest_first = F.sort_array(F.collect_set(F.struct(F.length("value").alias("size"), "value")), asc=False)
    values = materialize(secrets.groupBy(F.col("doc_id").alias("secret_doc")).agg(
        longest_first["value"].alias("secret_values")), "secret-values")
    joined = join_small(docs, values, docs[key] == values["secret_doc"], "left", values.count())
    alone = lambda value: F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")),
                                   F.lit(r"\E(?![\p{L}\p{N}])"))
    clean = F.aggregate("secret_values", F.col("text"), lambda text, value: F.regexp_replace(text, alone(value), F.lit(MASK)))
    return joined.withColumn("text", F.coalesce(clean, "text")).select(*docs.columns)


def scan_and_mask(docs: DataFrame, model: PipelineModel, dictionary: DataFrame, path: str = "source") -> DataFrame:
    """``docs`` with the secrets of each row masked, also in rows with a null or repeated id."""
    rows = with_row_key(docs)
    found = scan(rows.select(F.col(ROW_KEY).alias("doc_id"), path, "text"), model, dictionary, path)
    return mask(rows, found, ROW_KEY).select(*docs.columns)


def document_secrets(spark, tables_dir: str) -> DataFrame:
    """Secrets in all documents; the forest learns from the starter findings."""
    dictionary = read_dictionary(spark)
    return scan(spark.read.parquet(f"{tables_dir}/documents.parquet"), fit(starter_findings(spark), dictionary), dictionary)
