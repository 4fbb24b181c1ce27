"""Personal data in texts: strict patterns, and boosted trees over loose candidates.

Strict patterns find e-mail addresses, IPv4 addresses, payment cards and
international phone numbers. Two high-recall generators propose further spans:
written-out addresses and any longer group of digits. Gradient-boosted trees
score these by format and context.

The trees learn from this very collection. A bounded sample of confirmed addresses and
phone numbers is rewritten in the forms that the strict patterns miss, such as national
phone numbers and ``name [at] host [dot] org``. The same digits as plain numbers, amounts
and dates are the counterexamples. A threshold calibrated for precision on held-out
documents selects which candidates are redacted as well.

Everything runs as column expressions: positions follow from the lengths of the
pieces between matches, and the trained trees become CASE expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.common import read_table, settle

KINDS = ("email", "ip", "card", "phone", "address", "number")

# A match begins where a run of its first characters begins, or where the last
# match ended; possessive quantifiers keep long runs linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATES = {
    "address": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|[\[(]at[\])])\x20?[A-Za-z0-9-]++"
               r"(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]++)++",
    "number": r"(?<![0-9A-Za-z])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,24}+(?![0-9A-Za-z])",
}
#: Words that often stand before personal data.
CUES = "call|phone|tel|mobile|fax|mail|contact|card|visa|account|iban|ssn|passport|address|reach"
FEATURES = ("digits", "chars", "separators", "plus", "at", "luhn", "cue", "colon", "letters", "line_start", "first", "last",
            "ends_in_letter")
CONTEXT = 24  # characters before a candidate that count
STEP = 128  # matches whose places are worked out together

#: Ten digits in other forms, and whether that is personal data: phone and identity numbers, then
#: plain numbers, amounts and dates.
NUMBER_FORMS = (
    ("(...)(...)(....)", "$1-$2-$3", 1), ("(...)(...)(....)", "($1) $2-$3", 1), (".(..)(.......)", "0$1 $2", 1),
    (".(...)(..)(....)", "$1-$2-$3", 1),
    ("(.*)", "$1", 0), ("..(.*)", "$1", 0), ("(.)(...)(...)(...)", "$1 $2 $3 $4", 0), (".(...)(...)(...)", "$1.$2.$3", 0),
    ("(..)(.)(.).*", "20$1-0$2-1$3", 0), ("(.......)(..).", "$1.$2", 0),
)
ADDRESS_FORMS = ((" [at] ", " [dot] "), (" (at) ", " (dot) "), ("[at]", "."), (" @ ", " . "))

OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


MATCH = "struct<start:int,end:int,value:string,before:string>"


def found(text: Column, pattern: str) -> Column:
    """All matches, left to right, in code points, each with up to ``CONTEXT``
    characters between the match before and itself.

    Matches are taken ``STEP`` at a time, as a list that grows by one is copied each time."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values)), values,
                       lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value"),
                                                   F.right(gap, F.lit(CONTEXT)).alias("before")))
    # In an array of its own, the list is worked out once and not for every group.
    groups = F.transform(F.array(steps), lambda all_steps: F.transform(
        F.sequence(F.lit(0), F.greatest(F.floor((F.size(all_steps) - 1) / STEP), F.lit(0)).cast("int")),
        lambda i: F.slice(all_steps, i * STEP + 1, F.lit(STEP))))[0]

    def state(at: Column, out: Column) -> Column:
        return F.struct(at.cast("int").alias("at"), out.alias("out"))

    def step(acc: Column, x: Column) -> Column:
        begin = acc["at"] + x["gap"]
        end = begin + F.length(x["value"])
        return state(end, F.concat(acc["out"], F.array(F.struct(
            begin.alias("start"), end.alias("end"), x["value"].alias("value"), x["before"].alias("before")))))

    none = F.array().cast(f"array<{MATCH}>")
    done = F.aggregate(groups, F.array(state(F.lit(0), none)), lambda acc, group: F.concat(
        acc, F.array(F.aggregate(group, state(F.element_at(acc, -1)["at"], none), step))))
    return F.flatten(F.transform(done, lambda x: x["out"]))


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, n - i + 1, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return (n > 0) & (F.aggregate(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), F.lit(0), add) % 10 == 0)


def _valid(kind: str, value: Column) -> Column:
    digits = digits_of(value)
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _spans(text: Column, kind: str) -> Column:
    """Confirmed spans of one strict kind: array<struct<start, kind, end>>."""
    needs = {"email": text.contains("@"), "phone": text.contains("+")}.get(kind, text.rlike("[0-9]"))
    spans = F.transform(F.filter(found(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"])),
                        lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                                           m["end"].alias("end")))
    return F.when(needs, spans).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))


def _candidates(text: Column, kind: str) -> Column:
    """Loose spans of one generator with their features."""
    def describe(m: Column) -> Column:
        value, digits, before = m["value"], digits_of(m["value"]), F.lower(m["before"])
        features = {
            "digits": F.length(digits), "chars": F.length(value),
            "separators": F.length(F.regexp_replace(value, "[^\x20().-]", "")),
            "plus": value.startswith("+"), "at": value.contains("@"),
            "luhn": F.length(digits).between(14, 19) & luhn(digits), "cue": before.rlike(CUES),
            "colon": before.rlike("[:=#]\x20*$"), "letters": F.length(F.regexp_replace(value, "[^A-Za-z]", "")),
            "line_start": (m["start"] == 0) | before.endswith("\n"),
            "first": F.length(F.regexp_extract(value, "[0-9A-Za-z]+", 0)),
            "last": F.length(F.regexp_extract(value, "[0-9A-Za-z]+$", 0)), "ends_in_letter": value.rlike("[A-Za-z]$"),
        }
        return F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"),
                        value.alias("value"), *(features[f].cast("double").alias(f) for f in FEATURES))

    none = "array<struct<start:int,kind:int,end:int,value:string," + ",".join(f"{f}:double" for f in FEATURES) + ">>"
    needs = text.rlike(r"@|[\[(]at[\])]" if kind == "address" else "[0-9]")
    return F.when(needs, F.transform(found(text, CANDIDATES[kind]), describe)).otherwise(F.array().cast(none))


def _confirmed(value: Column) -> Column:
    """Whether a strict pattern finds something in a candidate."""
    return F.exists(F.array(*(F.size(_spans(value, kind)) > 0 for kind in PATTERNS)), lambda x: x)


def scan(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: id, text, base (strict spans in order) and loose (candidates)."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    return docs.select(
        F.col(f"`{id_col}`").alias("id"), text.alias("text"),
        F.array_sort(F.concat(*(_spans(text, k) for k in PATTERNS))).alias("base"),
        F.concat(*(_candidates(text, k) for k in CANDIDATES)).alias("loose"))


def _tree(node, c: Column) -> Column:
    """A fitted regression tree as a CASE expression over a candidate's features."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(c[FEATURES[split.featureIndex()]] <= float(split.threshold()),
                  _tree(node.leftChild(), c)).otherwise(_tree(node.rightChild(), c))


def _examples(sample: DataFrame) -> DataFrame:
    """Rewritten forms of the confirmed values in a sample of texts: h, label and features."""
    def matches(kind: str) -> DataFrame:
        some = F.slice(F.filter(found(F.col("text"), PATTERNS[kind]), lambda m: _valid(kind, m["value"])), 1, 20)
        return sample.select("h", F.explode(some).alias("m")).select("h", "m.before", "m.value")

    def form(value: Column, label: int) -> Column:
        return F.struct(value.alias("value"), F.lit(float(label)).alias("label"))

    ten = F.right(digits_of(F.col("value")), F.lit(10))
    numbers = [form(F.regexp_replace(ten, f"^{digits}$", to), label) for digits, to, label in NUMBER_FORMS]
    user, host = F.substring_index("value", "@", 1), F.substring_index("value", "@", -1)
    addresses = [form(F.concat(user, F.lit(at), F.replace(host, F.lit("."), F.lit(dot))), 1) for at, dot in ADDRESS_FORMS]
    addresses += [form(F.concat(user, F.lit(f" @ {price}")), 0) for price in ("3.50", "12.99")]
    texts = None
    for kind, generator, forms in (("phone", "number", numbers), ("email", "address", addresses)):
        rewritten = matches(kind).select("h", "before", F.explode(F.array(*forms)).alias("f"))
        text = F.concat("before", "f.value")
        some = rewritten.select("h", "f.label", F.length(text).alias("size"), F.explode(_candidates(text, generator)).alias("c"))
        texts = some if texts is None else texts.unionByName(some)
    return texts.where("c.end = size").select("h", "label", "c.*")


def train(docs: DataFrame, sample_docs: int = 2000, precision: float = 0.98, seed: int = 7):
    """Fit the trees on documents (id, text); returns a function from a candidate to "is
    personal data", or None when the sample lacks examples.

    About ``sample_docs`` documents with an address or a phone number are looked at.
    A hash picks them, so every run picks the same ones."""
    able = docs.where(F.col("text").rlike(r"@|\+[0-9]")).select(F.xxhash64("id", "text").alias("h"), "text")
    share = min(1.0, sample_docs / max(able.count(), 1))
    rows = settle(_examples(able.where(F.pmod("h", F.lit(1 << 30)) < int(share * (1 << 30)))), "pii-sample")
    held_out = F.pmod(F.xxhash64("h"), F.lit(4)) == 0
    if rows.select("label", held_out).distinct().count() < 4:
        return None
    data = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    model = GBTClassifier(maxIter=8, maxDepth=4, seed=seed, checkpointInterval=-1).fit(data.where(~held_out))
    scored = (model.transform(data.where(held_out))
              .select(F.round(vector_to_array("probability")[1], 2).alias("p"), "label")
              .groupBy("p").agg(F.sum("label").alias("good"), F.count("*").alias("all")).collect())  # 101 rows at most
    threshold, good, total = 1.01, 0.0, 0
    for row in sorted(scored, key=lambda r: -r.p):
        good, total = good + row.good, total + row["all"]
        if row.good and good >= precision * total:
            threshold = row.p
    trees = [(w, t._call_java("rootNode")) for w, t in zip(model.treeWeights, model.trees)]

    def chosen(c: Column) -> Column:
        score = sum((_tree(root, c) * float(w) for w, root in trees), F.lit(0.0))
        return F.round(1 / (1 + F.exp(-2 * score)), 2) >= threshold

    return chosen


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Find personal data in every text.

    Returns one row per input row: ``id_col``, text (null as empty), base
    (spans of the strict patterns) and spans (those and the ones that the trees
    add where no strict pattern matches), both arrays of struct<start, kind, end> in order, in code
    points, ``kind`` being a place in ``KINDS``. Texts without a match have empty
    arrays; repeated rows count each for itself; an empty table gives an empty result. ``options`` go to ``train``."""
    scanned = scan(docs, id_col, text_col)
    chosen = train(scanned.select("id", "text"), **options)
    added = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    if chosen is not None:
        added = F.transform(F.filter("loose", lambda c: chosen(c) & ~_confirmed(c["value"])),
                            lambda c: F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end")))
    return scanned.select(F.col("id").alias(id_col), "text", "base",
                          F.array_sort(F.concat("base", added)).alias("spans"))


def redact(found_data: DataFrame) -> DataFrame:
    """The texts of ``personal_data`` with each span replaced by its kind in
    angle brackets; of overlapping spans the first counts."""
    names = F.array(*map(F.lit, KINDS))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(F.col("text"), acc["at"] + 1, s["start"] - acc["at"])
        return F.when(s["start"] < acc["at"], acc).otherwise(F.struct(
            s["end"].alias("at"), F.concat(acc["out"], gap, F.lit("<"), names[s["kind"]], F.lit(">")).alias("out")))

    clean = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda acc: F.concat(acc["out"], F.substring(F.col("text"), acc["at"] + 1, F.length("text"))))
    return found_data.withColumn("text", clean).drop("base", "spans")


def _listed(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def _count_of(spans: str, kind: str) -> Column:
    # The condition takes one argument: a second one would be the place in the array.
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: confirmed spans by kind, their digest, and all spans to redact."""
    found_data = personal_data(read_table(spark, sf_dir, "documents"))
    counts = [_count_of("base", kind).alias(f"n_{kind}") for kind in PATTERNS]
    return found_data.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"),
                             _listed("spans").alias("spans"))
