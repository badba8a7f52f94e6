"""Personal data in texts: fixed patterns, and further spans found by weak supervision.

E-mail addresses, IP addresses, card and phone numbers in their usual form are found by pattern. People also
write them loosely: ``name (at) host dot com``, or a phone number without its country code. For such
candidates nobody has labels, but several labelers have an opinion: the shape of the span, a gazetteer of
mail hosts, endings and dialling prefixes, and the words before it. Expectation-maximisation estimates how
reliable each labeler is from how they agree, and the resulting probabilities train a small classifier that
decides which candidates are added.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.llm.text import materialize, read

KINDS = ("email", "ip", "card", "phone")

# Patterns of the usual forms. Possessive quantifiers and starts at the edge of a run keep long runs linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Patterns of loosely written forms, the candidates of the labelers.
LOOSE_EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]{1,64}+\x20?[\[(]?(?:\x20at\x20|(?<=[\[(])(?:at|AT)(?=[\])]))[\])]?\x20?"
    r"[A-Za-z0-9-]{1,63}+(?:(?:\.|\x20?[\[(]dot[\])]\x20?|\x20dot\x20)[A-Za-z0-9-]{1,63}+){1,4}+"
)
LOOSE_PHONE = r"(?<![0-9+.(-])\(?[0-9]{2,5}\)?(?:[\x20./-][0-9]{2,5}){1,4}+(?![0-9])"

MAIL_HOSTS = ("gmail", "yahoo", "hotmail", "outlook", "icloud", "mail", "gmx", "web", "aol", "proton", "orange", "example")
MAIL_ENDINGS = ("com", "net", "org", "edu", "gov", "de", "fr", "es", "uk", "eu", "io", "info")
PHONE_CUES = ("phone", "tel", "telephone", "mobile", "cell", "call", "fax", "telefon", "handy", "téléphone", "portable", "teléfono", "móvil")
MAIL_CUES = ("mail", "email", "e-mail", "contact", "write", "kontakt", "courriel", "correo", "contacto")
OTHER_CUES = ("isbn", "order", "invoice", "version", "page", "part", "no", "nr", "id", "total", "price", "arrived", "look", "meet")
CONTEXT = 24

# Reliability assumed of each labeler before any data: the chance of its vote on true and on false spans.
PRIOR_VOTES = {"shape": (0.7, 0.3), "gazetteer": (0.7, 0.2), "context": (0.6, 0.05), "other": (0.05, 0.4)}
PRIOR_WEIGHT = 20.0
LABELERS = tuple(PRIOR_VOTES)
MIN_PROBABILITY = 0.5


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Luhn check of a string of digits: every second digit from the right counts double, digits added up."""
    places = F.sequence(F.lit(1), F.length(number))

    def value(place: Column) -> Column:
        digit = F.substring(number, -place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(places, F.lit(0), lambda total, place: total + value(place)) % 10 == 0


def valid_ip(text: Column) -> Column:
    """Whether all parts of a dotted number are at most 255."""
    return F.forall(F.split(text, r"\."), lambda x: F.regexp_replace(x, "^0+(?=.)", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def valid_card(text: Column) -> Column:
    number = digits(text)
    return F.length(number).between(13, 19) & passes_luhn(number)


def valid_phone(text: Column) -> Column:
    return F.length(digits(text)).between(9, 15)


def spans(text: Column, kind: str, pattern: str, valid: Callable[[Column], Column] | None, hint: Column) -> Column:
    """All matches of ``pattern`` as structs of kind, start, end and the words before; none where ``hint`` fails.

    Positions are in code points. The texts between matches and the matches themselves alternate, so their
    lengths add up to every start.
    """
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    pairs = F.zip_with(F.split(text, pattern, -1), found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    pairs = F.filter(pairs, lambda p: p["match"].isNotNull())
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,match:string,before:string>>")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["match"])
        before = F.right(pair["gap"], F.lit(CONTEXT))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["match"].alias("match"), before.alias("before"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    placed = F.when(hint & (F.size(found) > 0), F.aggregate(pairs, start, step, lambda s: s["spans"])).otherwise(empty)
    return F.filter(placed, lambda s: valid(s["match"])) if valid else placed


def usual_spans(text: Column) -> list[Column]:
    """Spans of each kind of :data:`KINDS` in its usual form."""
    return [
        spans(text, "email", EMAIL, None, text.contains("@")),
        spans(text, "ip", IP, valid_ip, text.rlike(r"[0-9]\.[0-9]")),
        spans(text, "card", CARD, valid_card, F.lit(True)),
        spans(text, "phone", PHONE, valid_phone, text.contains("+")),
    ]


def loose_spans(text: Column) -> Column:
    """Candidates in loose forms."""
    mail = spans(text, "email", LOOSE_EMAIL, None, text.rlike(r"(?:\x20|[\[(])(?:at|AT)(?:\x20|[\])])") & text.rlike(r"dot|@|\.[a-z]"))
    return F.concat(mail, spans(text, "phone", LOOSE_PHONE, valid_phone, text.rlike(r"[0-9][\x20./)-]+[0-9]")))


def votes(span: Column) -> dict[str, Column]:
    """The labelers' votes on a candidate; each says yes or abstains, and ``other`` speaks against it."""
    mail, match, before = span["kind"] == "email", F.lower(span["match"]), F.lower(span["before"])

    def cue(words: tuple[str, ...]) -> Column:
        return before.rlike(rf"(?<![\p{{L}}])(?:{'|'.join(words)})[^\p{{L}}]*$")

    hosts, endings = "|".join(MAIL_HOSTS), "|".join(MAIL_ENDINGS)
    return {
        "shape": F.when(mail, match.rlike(r"[\[(](?:at|dot)[\])]|\x20dot\x20")).otherwise(match.rlike(r"^\([0-9]+\)|^0[0-9]+[\x20/-]")),
        "gazetteer": F.when(mail, match.rlike(rf"(?<![a-z])(?:{hosts})(?![a-z]).*(?<![a-z])(?:{endings})$")).otherwise(match.rlike(r"^\(?0[1-9]|555")),
        "context": F.when(mail, cue(MAIL_CUES)).otherwise(cue(PHONE_CUES)),
        "other": cue(OTHER_CUES),
    }


def estimate_reliability(patterns: list[tuple[tuple[int, ...], float]], rounds: int = 50) -> tuple[float, dict[str, tuple[float, float]]]:
    """Share of true spans, and each labeler's chance to vote on true and on false ones, by expectation-maximisation.

    ``patterns`` are the combinations of votes and how often each occurs: 2^4 at most. The priors count as
    :data:`PRIOR_WEIGHT` further candidates, half of them true.
    """
    share, rates = 0.5, dict(PRIOR_VOTES)
    for _ in range(rounds):
        true = [(v, n * _posterior(v, share, rates), n) for v, n in patterns]
        yes, every = sum(t for _, t, _ in true), sum(n for _, _, n in true)
        half = PRIOR_WEIGHT / 2
        share = (yes + half) / (every + PRIOR_WEIGHT)
        rates = {
            name: (
                (sum(t for v, t, _ in true if v[i]) + half * PRIOR_VOTES[name][0]) / (yes + half),
                (sum(n - t for v, t, n in true if v[i]) + half * PRIOR_VOTES[name][1]) / (every - yes + half),
            )
            for i, name in enumerate(LABELERS)
        }
    return share, rates


def _posterior(vote: tuple[int, ...], share: float, rates: dict[str, tuple[float, float]]) -> float:
    """Probability that a candidate with these votes is true."""
    true, false = share, 1 - share
    for given, name in zip(vote, LABELERS, strict=True):
        t, f = rates[name]
        true, false = true * (t if given else 1 - t), false * (f if given else 1 - f)
    return true / (true + false)


def train_classifier(patterns: list[tuple[tuple[int, ...], float]], rounds: int = 500) -> list[float]:
    """Intercept and weights of a logistic classifier of spans, trained on the estimated probabilities."""
    share, rates = estimate_reliability(patterns)
    every = [tuple(i >> k & 1 for k in range(len(LABELERS))) for i in range(1 << len(LABELERS))]
    counts = {v: 1.0 for v in every}  # each combination once, so that unseen ones are decided as well
    for vote, n in patterns:
        counts[vote] += n
    rows = [((1, *v), _posterior(v, share, rates), math.sqrt(n)) for v, n in counts.items()]
    weights, total = [0.0] * (len(LABELERS) + 1), sum(n for _, _, n in rows)
    for _ in range(rounds):
        errors = [(x, n * (p - 1 / (1 + math.exp(-sum(w * a for w, a in zip(weights, x, strict=True)))))) for x, p, n in rows]
        weights = [w + 2 * sum(e * x[i] for x, e in errors) / total for i, w in enumerate(weights)]
    return weights


def find_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``usual`` and ``added``: arrays of spans (kind, start, end) by kind, then start.

    NULL texts are empty. An added span never overlaps a usual one. Rows and columns stay as they are.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    usual = F.concat(*usual_spans(text))
    slim = "array<struct<kind:string,start:int,end:int>>"
    marked = docs.withColumn("usual", F.transform(usual, _place).cast(slim)).withColumn("loose", loose_spans(text))
    apart = F.filter("loose", lambda s: ~F.exists("usual", lambda u: (u["start"] < s["end"]) & (s["start"] < u["end"])))
    voted = F.transform(apart, lambda s: F.struct(_place(s).alias("span"), F.array(*[v.cast("int") for v in votes(s).values()]).alias("votes")))
    return marked.withColumn("loose", voted)


def _place(span: Column) -> Column:
    return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"))


def add_likely(found: DataFrame) -> DataFrame:
    """Replace the candidates ``loose`` of ``found`` by ``added``, those that the trained classifier accepts."""
    counted = found.select(F.explode("loose.votes").alias("votes")).groupBy("votes").count().collect()  # 2^4 rows at most
    intercept, *weights = train_classifier([(tuple(r["votes"]), float(r["count"])) for r in counted])
    least = math.log(MIN_PROBABILITY / (1 - MIN_PROBABILITY))

    def likely(candidate: Column) -> Column:
        return sum((candidate["votes"][i] * w for i, w in enumerate(weights)), F.lit(intercept)) > least

    return found.withColumn("added", F.transform(F.filter("loose", likely), lambda c: c["span"])).drop("loose")


def as_text(found: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def in_order(found: Column) -> Column:
    """Spans sorted by kind, in the order of :data:`KINDS`, then start."""
    return F.concat(*[F.array_sort(of_kind(found, kind)) for kind in KINDS])


def of_kind(found: Column, kind: str) -> Column:
    return F.filter(found, lambda s: s["kind"] == kind)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, and all spans."""
    found = find_spans(read(spark, folder, "documents").select("doc_id", "text")).drop("text")
    found = add_likely(materialize(found))
    counts = [F.size(of_kind(F.col("usual"), k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(as_text(F.col("usual")), 256).alias("base_sha256"),
        as_text(in_order(F.concat("usual", "added"))).alias("spans"),
        F.size("added").cast("long").alias("n_added"),
    )


def mask(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets; ``n_chars`` is counted anew.

    Overlapping spans are masked as one, named after the first. Documents without personal data, NULL
    texts included, stay as they are.
    """
    found = find_spans(docs.select(F.struct("*").alias("_row"), F.col(text_col).alias("_text")), "_text")
    found = add_likely(materialize(found))
    by_start = F.array_sort(F.transform(F.concat("usual", "added"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    text = F.col("_text")

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        name = F.when(span["start"] >= state["at"], F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["parts"], F.array(F.concat(gap, name))).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate(by_start, start, step, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.char_length(text))))
    found = found.withColumn("_masked", F.when(F.size(by_start) > 0, masked).otherwise(text))
    changed = {text_col: F.col("_masked"), "n_chars": F.when(F.size(by_start) > 0, F.char_length("_masked").cast("long")).otherwise(F.col("_row.n_chars"))}
    return found.select(*[changed.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])
