"""Replace personal data and keys by surrogates that look alike and stay apart.

Every entity gets a replacement computed from a secret key: digits for digits, letters for
letters, the same number of them, in the format of each mention; a name keeps the gender and script
of its title. Equal entities have equal surrogates in all documents. A surrogate that two entities
would share, or that is a real entity itself, is drawn again. Where that happens again and again, the
surrogates of names, mail addresses and phone numbers get longer, so that there is always a free one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.llm.expressions import let
from rankforge.plans.reuse import materialize

# Titles before a name: script, gender, words.
TITLES = [("latin", "f", "Mrs|Ms|Frau|Madame|Mme|Señora"), ("latin", "m", "Mr|Herr|Monsieur|Señor"), ("latin", "any", "Dr|Prof"), ("cyrillic", "f", "Г-жа|г-жа"), ("cyrillic", "m", "Г-н|г-н")]
# Syllables of invented names, and their endings by gender.
SYLLABLES = {"latin": "ba be do ga ka le li ma mi no ra ri sa te to vi".split(), "cyrillic": "ба бе до га ка ле ли ма ми но ра ри са те то ви".split()}
ENDINGS = {("latin", "f"): "na", ("latin", "m"): "n", ("latin", "any"): "l", ("cyrillic", "f"): "на", ("cyrillic", "m"): "н"}
#: Draws of a surrogate before it gets one more syllable, letter or digit.
DRAWS = 4
_TITLE = "|".join(words for _, _, words in TITLES)
_KINDS = {
    "email": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "phone": r"(?=[+(\d])(?<![\w.+])(?:\+(?=(?:[ .()-]{0,2}\d){8,15}(?!\d))\d{1,3}(?:[ .-]?\(?\d{1,4}\)?){2,6}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}-\d{3}-\d{4})(?!\d)",
    "address": r"(?=\d)(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "card": r"(?=\d)(?<![\w.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)",
    "key": r"(?<!\w)(?:AKIA[0-9A-Z]{16}|(?=[a-f]*\d)(?=\d*[a-f])[0-9a-f]{16,64})(?!\w)",
    "name": rf"(?<!\p{{L}})(?:{_TITLE})\.?(?: \p{{Lu}}(?:[\p{{L}}'’-]*\p{{L}})){{1,2}}",
}
ENTITY = "|".join(_KINDS.values())


def _kind(value: Column) -> Column:
    found = F.when(F.lit(False), "")
    for kind, pattern in _KINDS.items():
        found = found.when(value.rlike(f"^(?:{pattern})$"), kind)
    return found


def _canonical(value: Column, kind: Column) -> Column:
    """What mentions of one entity share: digits of numbers, lower case of addresses, the surname."""
    return (
        F.when(kind.isin("phone", "card"), F.regexp_replace(value, r"\D", ""))
        .when(kind == "email", F.lower(value))
        .when(kind == "name", F.substring_index(value, " ", -1))
        .otherwise(value)
    )


def _draw(digest: Column, at: Column, among: int) -> Column:
    """Number below ``among`` from two digits of ``digest``."""
    place = F.pmod(at, F.lit(62)) + 1
    return F.pmod(F.ascii(F.substr(digest, place, F.lit(1))) * 31 + F.ascii(F.substr(digest, place + 1, F.lit(1))), F.lit(among))


def _surrogate(canonical: Column, kind: Column, group: Column, attempt: Column, key: str) -> Column:
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, canonical, attempt.cast("string")), 256)

    more = F.floor(attempt / DRAWS).cast("int")

    def characters(d: Column) -> Column:
        fixed = F.when(kind == "email", F.length(canonical) - F.length(F.substring_index(canonical, ".", -1))).otherwise(F.length(canonical))
        first = F.when(kind == "card", 1).when(kind == "phone", 1).when(canonical.startswith("AKIA"), 4).otherwise(0)

        def one(c: Column, i: Column) -> Column:
            def pick(letters: str) -> Column:
                return F.substr(F.lit(letters), _draw(d, i, len(letters)) + 1, F.lit(1))

            hexed = (kind == "key") & ~canonical.startswith("AKIA")
            return (
                F.when((i < first) | (i >= fixed), c)
                .when(hexed, pick("0123456789abcdef"))
                .when(c.rlike("[0-9]"), pick("0123456789"))
                .when(c.rlike("[a-z]"), pick("abcdefghijklmnopqrstuvwxyz"))
                .when(c.rlike("[A-Z]"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
                .otherwise(c)
            )

        octets = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (_draw(d, i * 5, 254) + 1).cast("string"))
        plain = F.array_join(F.transform(F.split(canonical, ""), one), "")
        letters, digits = (F.right(F.translate(d, *table), more) for table in (("0123456789", "ghijklmnop"), ("abcdef", "012345")))
        plain = F.when(kind == "email", F.concat(letters, plain)).when(kind == "phone", F.concat(plain, digits)).otherwise(plain)
        names = F.when(F.lit(False), "")
        for (script, gender), ending in ENDINGS.items():
            syllables = F.array(*map(F.lit, SYLLABLES[script]))
            parts = F.transform(F.sequence(F.lit(0), more + 3), lambda i: F.get(syllables, _draw(d, i * 7, 16)))
            names = names.when(group == f"{script} {gender}", F.initcap(F.concat(F.array_join(parts, ""), F.lit(ending))))
        return F.when(kind == "address", F.array_join(octets, ".")).when(kind == "name", names).otherwise(plain)

    return let(digest, characters)


def _group(value: Column, kind: Column) -> Column:
    found = F.when(kind != "name", "")
    for script, gender, words in TITLES:
        found = found.when(value.rlike(rf"^(?:{words})\.? "), f"{script} {gender}")
    return found


def _formatted(value: Column, kind: Column, surrogate: Column) -> Column:
    """``surrogate`` written like the mention ``value``."""
    digits = F.transform(
        F.split(value, ""),
        lambda c, i: F.when(c.rlike("[0-9]"), F.substr(surrogate, F.length(F.regexp_replace(F.substr(value, F.lit(1), i + 1), r"\D", "")), F.lit(1))).otherwise(c),
    )
    return (
        F.when(kind.isin("phone", "card"), F.concat(F.array_join(digits, ""), F.substr(surrogate, F.length(F.regexp_replace(value, r"\D", "")) + 1)))
        .when(kind == "name", F.concat(F.regexp_extract(value, r"^\S+ ", 0), surrogate))
        .when((kind == "email") & (value == F.upper(value)), F.upper(surrogate))
        .otherwise(surrogate)
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entities`` (kind, group, canonical), distinct, with a ``surrogate`` of its own for each."""
    drawn = materialize(entities.withColumn("attempt", F.lit(0)), "surrogates")
    real = entities.select("kind", F.col("canonical").alias("surrogate"), F.lit(True).alias("real"))
    while True:
        columns = (F.col(c) for c in ("canonical", "kind", "group", "attempt"))
        named = materialize(drawn.withColumn("surrogate", _surrogate(*columns, key)), "surrogates")
        owners = named.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "canonical", "group")).alias("owner"), F.count("*").alias("n"))
        taken = owners.join(real, ["kind", "surrogate"], "left").filter("n > 1 OR real").groupBy("kind", "surrogate").agg(
            F.first("owner").alias("owner"), F.max("real").alias("real")
        )
        if taken.isEmpty():
            return named.drop("attempt")
        lost = F.coalesce("real", F.lit(False)) | (F.struct("attempt", "canonical", "group") != F.col("owner"))
        lost = F.coalesce(F.col("owner").isNotNull() & lost, F.lit(False))
        drawn = named.join(taken, ["kind", "surrogate"], "left").select(
            "kind", "group", "canonical", (F.col("attempt") + lost.cast("int")).alias("attempt")
        )


def replace_entities(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with every entity in ``text`` replaced, and their number in ``n_replaced``.

    A person is known by the surname after a title. The given name goes, and later mentions of the
    surname in the same text get the same surrogate; they don't count in ``n_replaced``.
    Null and empty texts stay as they are, and so do repeated rows; a column ``n_replaced`` is
    replaced. ``key`` must be kept secret: with it, a guess of the original can be checked.
    """
    pattern = F.lit(ENTITY)
    body = F.col(text)
    mentions = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(body, pattern, F.lit(0)))).alias("value"))
    known = mentions.distinct().withColumn("kind", _kind(F.col("value")))
    known = known.withColumns({"canonical": _canonical(F.col("value"), F.col("kind")), "group": _group(F.col("value"), F.col("kind"))})
    known = materialize(known, "entities")
    assigned = assign_surrogates(known.select("kind", "group", "canonical").distinct(), key)
    written = known.join(assigned, ["kind", "group", "canonical"]).select(
        "value",
        _formatted(F.col("value"), F.col("kind"), F.col("surrogate")).alias("written"),
        F.when(F.col("kind") == "name", F.struct("canonical", "surrogate")).alias("person"),
    )
    # texts with the same content get the same replacements, so their hashes are the key
    hashes = [F.xxhash64(body), F.xxhash64(F.lit("entity"), body)]
    places = docs.select(*(h.alias(n) for h, n in zip(hashes, "ab")), F.posexplode(F.regexp_extract_all(body, pattern, F.lit(0))).alias("place", "value"))
    filled = places.distinct().join(written, "value").groupBy("a", "b").agg(F.sort_array(F.collect_list(F.struct("place", "written", "person"))).alias("_written"))
    filled = filled.withColumnsRenamed({"a": "_a", "b": "_b"})
    joined = docs.join(filled, (hashes[0] == F.col("_a")) & (hashes[1] == F.col("_b")), "left")
    rest = F.split(body, ENTITY, -1)
    woven = F.array_join(F.zip_with(rest, "_written", lambda r, w: F.concat(r, F.coalesce(w["written"], F.lit("")))), "")
    people = F.array_compact(F.array_distinct(F.transform("_written", lambda w: w["person"])))

    def without(all_text: Column, person: Column) -> Column:
        alone = F.concat(F.lit(r"(?<!\p{L})"), person["canonical"], F.lit(r"(?!\p{L})"))
        return F.regexp_replace(all_text, alone, person["surrogate"])

    woven = F.aggregate(people, woven, without)
    return joined.withColumns(
        {text: F.when(F.col("_written").isNull(), body).otherwise(woven), "n_replaced": F.coalesce(F.array_size("_written"), F.lit(0))}
    ).drop("_a", "_b", "_written")
