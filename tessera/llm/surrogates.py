"""Replacing personal data by surrogates.

Each detected entity gets a replacement of its own type and format, made from a secret key
and the entity: an address stays an address, a name keeps its gender and script. The same
entity gets the same surrogate everywhere, so references still agree. Two entities never
share a surrogate and no surrogate equals an entity of the corpus: clashes are looked up
over all entities and moved to another surrogate until none is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.expressions import let, numbered, positions
from tessera.session import cut_lineage

MALE_TITLES = ("Mr", "Herr", "Herrn", "Monsieur", "M", "Señor", "Sr", "Господин")
FEMALE_TITLES = (
    "Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mademoiselle", "Mlle", "Señora", "Sra", "Señorita", "Srta", "Dra",
    "Госпожа",
)
NEUTRAL_TITLES = ("Dr", "Prof")
_TITLE = "(?:M\\.|(?:{})(?!\\p{{L}})\\.?)".format(
    "|".join(t for t in (*MALE_TITLES, *FEMALE_TITLES, *NEUTRAL_TITLES) if t != "M")
)
# "Luther King Sr.", "Maple Dr." and "size M." may also end an English sentence; these words
# then open the next. Elsewhere they may be names ("Dr. He").
_OPENERS = (
    "A|After|All|Although|An|And|As|At|Before|But|By|For|From|He|Her|His|How|However|I|If|In|It|Its|My|No|Of|On|One|Or|"
    "Our|She|Since|So|Some|That|The|Their|Then|There|These|They|This|Those|To|Turn|Was|We|What|When|Where|While|Who|"
    "Why|With|You|Your"
)
_SENTENCE_END = "(?:\\p{Lu}[\\p{L}'’-]{1,30} (?:Sr|Dr)|(?<!\\p{L})M)\\. "
_NAME_WORD = "\\p{Lu}[\\p{L}'’-]+"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

# What follows the area code: groups of three or four digits, of two, or a single one.
_SUBSCRIBER = "(?:[0-9]{3,4}(?:[ .-][0-9]{2,4}){1,2}|[0-9]{2}(?:[ .-][0-9]{2,3}){2,3}|[0-9]{5,9})"
_PHONES = (
    "(?:\\+[0-9]{1,3}[ .-]?)?(?:\\([0-9]{2,4}\\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}",
    "\\+[0-9]{8,15}",
    # +33 1 23 45 67 89, 0034 612 34 56 78, +49 (0)171 123 45 67
    "(?:\\+|00)[1-9][0-9]{0,2}[ .-]?(?:\\(0\\) ?)?(?:\\([0-9]{1,5}\\) ?|[0-9]{1,5}[ ./-])" + _SUBSCRIBER,
    # 030/12 34 56, 07911 123456
    "(?:\\(0[1-9][0-9]{1,3}\\) ?|0[1-9][0-9]{1,3}(?: ?[/-] ?|[ .]))" + _SUBSCRIBER,
    # 06 12 34 56 78, 612 34 56 78, 91 234 56 78; not within a longer row of pairs
    "(?<![0-9A-F][.-])(?:0[1-9](?:[ .-][0-9]{2}){4}|[6-9][0-9]{2}(?:[ .-][0-9]{2}){3}"
    "|[89][0-9][ .-][0-9]{3}(?:[ .-][0-9]{2}){2})(?!-[0-9A-F]{2}|\\.[0-9])",
)

# In order of preference where two patterns fit at the same place.
PATTERNS = {
    "email": "(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]+\\.){1,127}[A-Za-z]{2,}",
    "ip": f"(?<![0-9.]){_OCTET}(?:\\.{_OCTET}){{3}}(?![0-9]|\\.[0-9])",
    "iban": "(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "card": "(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9])",
    "id_number": "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "phone": f"(?<![0-9+])(?=[0-9+(])(?:{'|'.join(_PHONES)})(?![0-9])",
    "name": (
        f"(?<!\\p{{L}}){_TITLE}(?: {_TITLE})*+ (?!(?<={_SENTENCE_END})(?:{_OPENERS})(?!\\p{{L}}))"
        f"{_NAME_WORD}(?: {_NAME_WORD}){{0,2}}"
    ),
}
DETECTED = "|".join(PATTERNS.values())
# Every entity holds an at sign, two digits in reach of each other or a title.
_MAY_HOLD = f"@|[0-9][ .()-]{{0,2}}[0-9]|(?<!\\p{{L}}){_TITLE} \\p{{Lu}}"
MAX_ATTEMPTS = 50
SAME_LENGTH_ATTEMPTS = 4  # for the local part of an e-mail address; later ones add letters

# Syllables and endings that surrogate names are built from, by script and gender.
NAME_PARTS = {
    "latin": (
        "ba be do fa ga ka le lo ma mi na no pe ra ro sa ta ti va we".split(),
        {"female": ["ra", "lia", "na", "sa"], "male": ["ron", "bert", "mus", "rik"], "given": ["lin", "vel", "mis", "den"],
         "family": ["mann", "ler", "son", "berg", "ton", "ner"]},
    ),
    "cyrillic": (
        "ба ве до га ка ле ло ма ми на но пе ра ро са та ти ва".split(),
        {"female": ["на", "рия", "ла", "ся"], "male": ["слав", "мир", "рий", "тан"], "given": ["ли", "ше", "жи", "лю"],
         "family": ["енко", "ский", "цев", "нин"]},
    ),
}
_ALPHABETS = (
    ("[0-9]", "0123456789"),
    ("[a-z]", "abcdefghijklmnopqrstuvwxyz"),
    ("[A-Z]", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
)


def _number(digest: Column, at: Column | int) -> Column:
    """Byte ``at`` of a hexadecimal digest, from 0 to 255; positions wrap around."""
    at = F.lit(at) if isinstance(at, int) else at
    return F.conv(F.substring(digest, at % 32 * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _same_format(value: Column, digest: Column) -> Column:
    """``value`` with each ASCII letter and digit replaced by another of its class."""

    def other(i: Column) -> Column:
        char = F.substring(value, i, F.lit(1))
        number = _number(digest, i) + F.floor(i / 32).cast("int")
        out = char
        for pattern, alphabet in _ALPHABETS:
            out = F.when(char.rlike(pattern), F.substring(
                F.lit(alphabet), number % len(alphabet) + 1, F.lit(1)
            )).otherwise(out)
        return out

    return F.array_join(F.transform(positions(1, F.length(value)), other), "")


def _numeral(char: Column) -> Column:
    """A digit as it is, a capital letter as its number from A = 10 on."""
    return F.when(char.rlike("[0-9]"), char.try_cast("int")).otherwise(F.ascii(char) - 55)


def _characters(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def _iban(value: Column, digest: Column) -> Column:
    """Another account of the same country and format, with valid check digits."""

    def checked(body: Column) -> Column:
        moved = F.concat(F.regexp_replace(body, " ", ""), F.substring(value, 1, 2), F.lit("00"))
        rest = F.aggregate(_characters(moved), F.lit(0), lambda sum_, c: F.pmod(
            sum_ * F.when(c.rlike("[0-9]"), 10).otherwise(100) + _numeral(c), F.lit(97)))
        return F.concat(F.substring(value, 1, 2), F.lpad((98 - rest).cast("string"), 2, "0"), body)

    return let(_same_format(F.substring(value, F.lit(5), F.length(value)), digest), checked)


def _card(value: Column, digest: Column) -> Column:
    """Another card number of the same format, with a valid last digit."""

    def checked(start: Column) -> Column:
        backwards = F.reverse(_characters(F.regexp_replace(start, "[^0-9]", "")))
        doubled = F.transform(backwards, lambda c, i: _numeral(c) * F.when(i % 2 == 0, 2).otherwise(1))
        total = F.aggregate(doubled, F.lit(0), lambda sum_, n: sum_ + F.when(n > 9, n - 9).otherwise(n))
        return F.concat(start, F.pmod(-total, F.lit(10)).cast("string"))

    return let(_same_format(F.substring(value, F.lit(1), F.length(value) - 1), digest), checked)


def _ip(value: Column, digest: Column) -> Column:
    """A private address for a private one, a public one for any other."""
    private = value.rlike("^(?:10|127|192\\.168|169\\.254|172\\.(?:1[6-9]|2[0-9]|3[01]))\\.")
    # 11 to 126 begin public addresses.
    first = F.when(private, F.lit(10)).otherwise(_number(digest, 1) % 116 + 11)
    rest = F.transform(positions(2, F.lit(4)), lambda i: (_number(digest, i) % 254 + 1).cast("string"))
    return F.concat_ws(".", first.cast("string"), rest)


def _phone(value: Column, digest: Column) -> Column:
    """Another number of the same format behind the same country code."""
    code = F.regexp_extract(value, "^(?:(?:\\+|00)[1-9][0-9]{0,2}(?=[ .(-])|\\+[1-9])", 0)
    return F.concat(code, _same_format(F.substring(value, F.length(code) + 1, F.length(value)), digest))


def _name(value: Column, part: Column, digest: Column, attempt: Column) -> Column:
    """A made-up name of the same script, gender and capitals; attempts make it longer."""

    def built(script: str) -> Column:
        syllables, endings = NAME_PARTS[script]
        listed = F.array(*[F.lit(x) for x in syllables])
        stem = F.array_join(F.transform(
            positions(1, 2 + attempt), lambda i: F.get(listed, _number(digest, i) % len(syllables))
        ), "")
        ending = F.lit("")
        for kind, choices in endings.items():
            ending = F.when(part == kind, F.get(
                F.array(*[F.lit(x) for x in choices]), _number(digest, 0) % len(choices)
            )).otherwise(ending)
        return F.concat(stem, ending)

    name = F.when(value.rlike("\\p{IsCyrillic}"), built("cyrillic")).otherwise(built("latin"))
    return F.when(
        (F.upper(value) == value) & (F.length(value) > 1), F.upper(name)
    ).otherwise(F.initcap(name))


def surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """The ``attempt``-th surrogate of an entity, the same wherever it is computed."""

    def keyed(*parts: Column) -> Column:
        return F.sha2(F.concat_ws("\u0000", F.lit(key), *parts), 256)

    def letters(digest: Column, n: Column | int) -> Column:
        return F.translate(F.substring(digest, F.lit(1), F.lit(n) if isinstance(n, int) else n), "0123456789", "ghijklmnop")

    def made(digest: Column) -> Column:
        domain = F.substring_index(value, "@", -1)
        email = F.concat(
            _same_format(F.substring_index(value, "@", 1), digest),
            letters(digest, F.greatest(attempt - (SAME_LENGTH_ATTEMPTS - 1), F.lit(0))), F.lit("@"),
            letters(keyed(domain), 10), F.lit(".example"),
        )
        return (
            F.when(kind == "email", email)
            .when(kind == "ip", _ip(value, digest))
            .when(kind == "iban", _iban(value, digest))
            .when(kind == "card", _card(value, digest))
            .when(kind == "phone", _phone(value, digest))
            .when(kind.isin("male", "female", "given", "family"), _name(value, kind, digest, attempt))
            .when(kind == "title", value)
            .otherwise(_same_format(value, digest))
        )

    return let(keyed(kind, value, attempt.cast("string")), made)


def surrogate_dictionary(entities: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) for the distinct (kind, value) rows of ``entities``, with no
    surrogate given twice within a kind or equal to one of its values.

    Of entities that clash, the one settled longest (then the smallest) keeps its
    surrogate and the others try their next. Raises when a kind has too few surrogates.
    """
    tried = entities.select("kind", "value").distinct().withColumn("attempt", F.lit(0))
    values = None
    for _ in range(MAX_ATTEMPTS):
        named = cut_lineage(tried.withColumn(
            "surrogate", surrogate(F.col("kind"), F.col("value"), F.col("attempt"), key)
        ))
        values = named.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        holders = named.groupBy("kind", "surrogate").agg(
            F.min(F.struct("attempt", "value")).alias("holder"), F.count("*").alias("n")
        ).join(values, on=["kind", "surrogate"], how="left").where(
            (F.col("n") > 1) | F.col("real")
        ).where("kind != 'title'")
        clashes = cut_lineage(named.join(holders, on=["kind", "surrogate"]).where(
            F.col("real") | (F.col("holder.value") != F.col("value"))
        ).select("kind", "value", F.lit(1).alias("again")))
        if clashes.limit(1).count() == 0:
            return named.select("kind", "value", "surrogate")
        tried = named.join(clashes, on=["kind", "value"], how="left").select(
            "kind", "value", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt")
        )
    raise RuntimeError(f"surrogates still clash after {MAX_ATTEMPTS} attempts")


def _atoms(mention: Column) -> Column:
    """What a mention is replaced by parts of: an entity as a whole, or the title and the
    single words of a name, so that each word is recognised in every mention."""

    def of_name(word: Column) -> Column:
        titles = F.transform(F.filter(word, lambda w: w.rlike(f"^{_TITLE}$")), lambda w: F.regexp_replace(w, "\\.", ""))
        gender = F.when(F.arrays_overlap(titles, F.array(*map(F.lit, FEMALE_TITLES))), "female").when(
            F.arrays_overlap(titles, F.array(*map(F.lit, MALE_TITLES))), "male"
        ).otherwise("given")
        return let(F.struct(gender.alias("gender"), F.size(titles).alias("n")), lambda told: F.transform(
            word, lambda w, i: F.struct(
                F.when(i == F.size(word) - 1, "family").when(i < told["n"], "title").otherwise(told["gender"]).alias("kind"),
                w.alias("value"),
            )
        ))

    kind = F.lit("family")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(mention.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return let(kind, lambda k: F.when(k == "name", let(F.split(mention, " "), of_name)).otherwise(
        F.array(F.struct(k.alias("kind"), mention.alias("value")))
    ))


def _lone_names(atom: Column, known: Column) -> Column:
    """``atom`` with ``shouted``. A name that stands alone is the same word that the text has behind
    a title, so it takes that word's kind, also where it is written in capitals."""
    same = F.filter(known, lambda k: (k["value"] == atom["value"]) | (F.upper(k["value"]) == atom["value"]))
    return F.when((atom["kind"] == "family") & (F.size(same) > 0), let(F.get(same, F.lit(0)), lambda k: F.struct(
        k["kind"].alias("kind"), k["value"].alias("value"), (k["value"] != atom["value"]).alias("shouted")
    ))).otherwise(F.struct(atom["kind"].alias("kind"), atom["value"].alias("value"), F.lit(False).alias("shouted")))


def _with_known_gender(named: DataFrame) -> DataFrame:
    """The dictionary ``named``, in which a given name after a title for either gender has
    the surrogate that it has after "Mrs" or "Mr", if it occurs so."""
    known = named.where(F.col("kind").isin("male", "female")).groupBy("value").agg(
        F.min_by("surrogate", "kind").alias("known")
    ).withColumn("kind", F.lit("given"))
    return named.join(known, on=["kind", "value"], how="left").select(
        "kind", "value", F.coalesce("known", "surrogate").alias("surrogate")
    )


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced; its columns and all texts
    without personal data stay as they are.

    Found are e-mail and IP addresses, phone, card, account and identity numbers, and names
    after a title; the words of a name found so are also replaced where they stand alone in
    the same text, in capitals too, if they have three letters or more. Names that never follow a title are not found, nor are those that begin with
    a small particle ("Herr von ..."), nor phone numbers written without any separator or
    country code. Null and empty texts and repeated rows are kept. Only texts that hold an
    entity are written out and shuffled.
    """
    text = F.col(text_col)
    holds = F.coalesce(text.rlike(_MAY_HOLD) & text.rlike(DETECTED), F.lit(False))
    titled = F.regexp_extract_all(text, F.lit(f"(?:{PATTERNS['name']})"), F.lit(0))
    known = F.filter(F.array_distinct(F.flatten(F.transform(titled, _atoms))), lambda a: (a["kind"] != "title") & (F.length(a["value"]) > 2))
    # A name consists of letters, hyphens and apostrophes, so it is its own pattern.
    pattern = let(F.transform(known, lambda a: a["value"]), lambda names: F.when(F.size(names) == 0, F.lit(DETECTED)).otherwise(
        F.concat(F.lit(f"{DETECTED}|(?<!\\p{{L}})(?:"), F.array_join(F.array_union(names, F.transform(names, F.upper)), "|"), F.lit(")(?!\\p{L})"))
    ))
    holding = numbered(docs.where(holds).select(
        F.struct("*").alias("row"), text.alias("text"), pattern.alias("pattern"), known.alias("known")
    ).withColumn("mentions", F.regexp_extract_all("text", F.col("pattern"), F.lit(0))))

    atoms = holding.select("row_id", "known", F.posexplode("mentions").alias("at", "mention")).select(
        "row_id", "at", "known", F.posexplode(_atoms(F.col("mention"))).alias("part", "atom")
    ).select("row_id", "at", "part", F.inline(F.array(_lone_names(F.col("atom"), F.col("known")))))
    replaced = atoms.join(_with_known_gender(surrogate_dictionary(atoms, key)), on=["kind", "value"]).groupBy("row_id").agg(
        F.sort_array(F.collect_list(F.struct(
            "at", "part", F.when(F.col("shouted"), F.upper("surrogate")).otherwise(F.col("surrogate")).alias("surrogate")
        ))).alias("found")
    )
    gaps = F.split("text", F.col("pattern"), -1)
    # The first part of a mention follows the text before it, the others a space.
    rewritten = let(gaps, lambda gap: F.concat(
        F.array_join(F.transform(F.col("found"), lambda x: F.concat(
            F.when(x["part"] == 0, F.get(gap, x["at"])).otherwise(" "), x["surrogate"]
        )), ""),
        F.get(gap, F.size("mentions")),
    ))
    changed = holding.join(replaced, on="row_id").withColumn("new_text", rewritten).select(*[
        F.col("new_text" if c == text_col else f"row.`{c}`").alias(c) for c in docs.columns
    ])
    return docs.where(~holds).unionByName(changed)
