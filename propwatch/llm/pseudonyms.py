"""Format-preserving pseudonyms for personal data, with Spark functions only.

Card numbers (Luhn), bank accounts (IBAN, modulo 97), dates and IPv4 addresses are checked first, so other
long numbers stay as they are. A valid value's digits run through a keyed Feistel network over exactly its
format: the result is again valid, looks alike, and is the same for the same value in every document.
Phone numbers keep their country code. Mail addresses and hexadecimal secrets get keyed names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
# Java regular expressions. Each starts only where a word starts, so that scanning a text stays linear.
MAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
SECRET = r"(?<![\p{L}\p{N}])[0-9a-fA-F]{32,128}(?![\p{L}\p{N}])"
# Where the country fixes the length, a word or number behind the value is not taken for a part of it.
ACCOUNT_LENGTHS = {15: "NO", 16: "BE", 18: "DK|FI|FO|GL|NL", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|XK", 21:
                   "CH|HR|LI|LV", 22: "BG|BH|CR|DE|GB|GE|IE|ME|RS", 23: "AE|GI|IL|IQ|TL", 24:
                   "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "PT", 26: "IS|TR", 27: "FR|GR|IT|MC|MR|SM", 28:
                   "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU", 31: "MT|SC"}
ACCOUNT = (r"(?<![\p{L}\p{N}])(?:"
           + "".join(rf"(?:{c})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (rf" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
                     + r"(?![\p{L}\p{N}])|" for n, c in ACCOUNT_LENGTHS.items())
           + r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}]))")
PHONE_LENGTHS = {8: "45|47", 9: "31|33|34|41|48|61|351|420", 10: "1|7|30|91"}
PHONE = (r"(?<![\p{L}\p{N}+])\+(?:"
         + "".join(rf"(?:{c})(?:[ .()-]{{0,2}}[0-9]){{{n}}}(?![0-9])|" for n, c in PHONE_LENGTHS.items())
         + r"[0-9]{1,3}[ .-]?\(?[0-9]{1,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9]))")
DATE = r"(?<![\p{L}\p{N}./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![0-9])"
ADDRESS = r"(?<![\p{L}\p{N}.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
# A run of numbers that may hold cards anywhere, up to a date or address.
NUMBERS = (r"(?<![\p{L}\p{N}])(?=[0-9](?:[ -]?[0-9]){12})[0-9]++(?![\p{L}\p{N}])"
           rf"(?:[ -](?!{DATE}|{ADDRESS})[0-9]++(?![\p{{L}}\p{{N}}]))*+")
# A card opens with an issuer's digits. It is printed in one piece or in groups of 4-4-4-4, 4-4-4-4-3, 4-6-5 or 4-6-4.
ISSUER = r"(?:4|5[0-8]|6|3(?:0[0-5]|[4-9])|2(?:22[1-9]|2[3-9][0-9]|[3-6][0-9]{2}|7[01][0-9]|720))"
PRINTED = [r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}", r"[0-9]{4}(?:[ -][0-9]{4}){3}[ -][0-9]{3}", r"[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"]
ANY = "|".join([MAIL, SECRET, ACCOUNT, PHONE, DATE, ADDRESS, NUMBERS])


def bound(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def keyed(key: str, *parts: Column | str) -> Column:
    """Hexadecimal keyed digest of the parts."""
    inner = F.sha2(F.concat_ws("|", F.lit(key), *[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]), 256)
    return F.sha2(F.concat(F.lit(key), inner), 256)


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: str) -> Column:
    """Permute the pairs (left, right) of 0..left_size-1 and 0..right_size-1: a struct ``l``, ``r``.

    Every round adds a keyed digest of one half to the other, so each round, and the whole, is one to one."""
    def turn(state: Column, i: Column) -> Column:
        other = F.when(i % 2 == 0, state["r"]).otherwise(state["l"])
        digest = F.conv(F.substring(keyed(key, kind, i, other, left_size, right_size), 1, 15), 16, 10).cast("long")
        return F.struct(
            F.when(i % 2 == 0, (state["l"] + digest % left_size) % left_size).otherwise(state["l"]).alias("l"),
            F.when(i % 2 == 1, (state["r"] + digest % right_size) % right_size).otherwise(state["r"]).alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits (2 to 36)."""
    size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")

    def permuted(d: Column) -> Column:
        half = F.floor(F.length(d) / 2).cast("int")
        rest = F.length(d) - half
        moved = feistel(F.substr(d, F.lit(1), half), F.substr(d, half + 1), size(half), size(rest), key, kind)
        return bound(moved, lambda m: F.concat(F.lpad(m["l"].cast("string"), half, "0"), F.lpad(m["r"].cast("string"), rest, "0")))

    return bound(digits, permuted)


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def put_digits(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced, in order; everything else keeps its place."""
    char = lambda i: F.substr(text, i, F.lit(1))
    return bound(digits, lambda d: F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.when(
        char(i).rlike("[0-9]"), F.substr(d, F.length(digits_of(F.substr(text, F.lit(1), i))), F.lit(1))).otherwise(char(i))), ""))


def new_card(card: Column, key: str) -> Column:
    def checked(body: Column) -> Column:
        fits = F.filter(F.array(*[F.lit(str(i)) for i in range(10)]), lambda d: F.call_function("luhn_check", F.concat(body, d)))
        return put_digits(card, F.concat(body, F.get(fits, F.lit(0))))

    def moved(digits: Column) -> Column:
        inner = F.substr(digits, F.lit(2), F.length(digits) - 2)
        return bound(F.concat(F.substr(digits, F.lit(1), F.lit(1)), permute_digits(inner, key, "card")), checked)

    return F.when(F.call_function("luhn_check", digits_of(card)), bound(digits_of(card), moved))


def new_cards(numbers: Column, key: str) -> Column:
    """``new``: a run of numbers with the valid cards in it replaced, and ``n``, how many.

    A card can begin at any number. Where two valid ones overlap, the first is replaced."""
    found = F.concat(*[F.regexp_extract_all(numbers, F.lit(f"(?<![0-9])(?={ISSUER})(?=({p})(?![0-9]))"), F.lit(1)) for p in PRINTED])
    valid = F.array_distinct(F.filter(found, lambda c: F.call_function("luhn_check", digits_of(c))))
    pattern = F.concat(F.lit(f"(?<![0-9])(?={ISSUER})(?:"), F.array_join(valid, "|"), F.lit(")(?![0-9])"))
    cards = F.regexp_extract_all(numbers, pattern, F.lit(0))
    pieces = F.zip_with(F.split(numbers, pattern, -1), F.transform(cards, lambda c: new_card(c, key)),
                        lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return F.when(F.size(valid) > 0, F.struct(F.array_join(pieces, "").alias("new"), F.size(cards).alias("n"))).otherwise(
        F.struct(numbers.alias("new"), F.lit(0).alias("n")))


def remainder(code: Column) -> Column:
    """Letters and digits read as one number (A is 10, B is 11, ...), modulo 97."""
    return F.aggregate(F.filter(F.split(code, ""), lambda c: c != ""), F.lit(0), lambda a, c: F.when(
        c.rlike("[0-9]"), (a * 10 + F.ascii(c) - 48) % 97).otherwise((a * 100 + F.ascii(c) - 55) % 97).cast("int"))


def new_account(account: Column, key: str) -> Column:
    plain = F.replace(account, F.lit(" "), F.lit(""))
    country, own = F.substr(plain, F.lit(1), F.lit(2)), F.substr(plain, F.lit(5))
    valid = remainder(F.concat(own, F.substr(plain, F.lit(1), F.lit(4)))) == 1
    digits = digits_of(own)

    def checked(moved: Column) -> Column:
        check = F.lpad((98 - remainder(F.concat(moved, country, F.lit("00")))).cast("string"), 2, "0")
        return put_digits(account, F.concat(check, digits_of(moved)))

    return F.when(valid & (F.length(digits) > 3), bound(put_digits(own, permute_digits(digits, key, "account")), checked))


def new_phone(phone: Column, key: str) -> Column:
    country = F.regexp_extract(phone, r"^\+(?:[0-9]{1,3}(?![0-9])|[0-9]{2})", 0)
    own = F.substr(phone, F.length(country) + 1)
    return F.concat(country, put_digits(own, permute_digits(digits_of(own), key, "phone")))


def new_date(date: Column, key: str) -> Column:
    """Dates move within their stretch of 36,500 days, counted from 1930."""
    iso, slash = date.rlike("^[0-9]{4}-"), date.contains("/")
    day = F.when(iso, F.try_to_date(date, "yyyy-MM-dd")).when(slash, F.try_to_date(date, "dd/MM/yyyy")).otherwise(
        F.try_to_date(date, "dd.MM.yyyy"))
    start = F.lit("1930-01-01").cast("date")
    since = F.datediff(day, start)
    place = F.pmod(since, F.lit(36500))
    moved = feistel(F.floor(place / 146), place % 146, F.lit(250), F.lit(146), key, "date")
    new = bound(moved, lambda m: F.date_add(start, (since - place + m["l"] * 146 + m["r"]).cast("int")))
    return bound(new, lambda d: F.when(iso, F.date_format(d, "yyyy-MM-dd")).when(slash, F.date_format(d, "dd/MM/yyyy")).otherwise(
        F.date_format(d, "dd.MM.yyyy")))


def new_address(address: Column, key: str) -> Column:
    parts = F.transform(F.split(address, r"\."), lambda x: x.cast("int"))
    moved = feistel(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], F.lit(65536), F.lit(65536), key, "address")
    new = bound(moved, lambda m: F.concat_ws(".", *[
        x.cast("string") for half in ("l", "r") for x in (F.floor(m[half] / 256), m[half] % 256)]))
    return F.when(F.forall(parts, lambda x: x < 256), new)


def new_value(found: Column, key: str) -> Column:
    """``new``: the pseudonym of one match of ``ANY``, or the match itself if it isn't valid; ``n``: how many
    values were replaced."""
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    digest = lambda kind: keyed(key, kind, F.lower(found))
    one = F.coalesce(
        F.when(found.contains("@"), F.concat(F.lit("user-"), F.substring(digest("mail"), 1, 16), F.lit("@example.org")))
        .when(whole(SECRET), F.substr(F.repeat(digest("secret"), 2), F.lit(1), F.length(found)))
        .when(found.startswith("+"), new_phone(found, key))
        .when(whole(ACCOUNT), new_account(found, key))
        .when(whole(DATE), new_date(found, key))
        .when(whole(ADDRESS), new_address(found, key)), found)
    return F.when(found.rlike("^[0-9 -]+$") & ~whole(f"{SECRET}|{DATE}"), new_cards(found, key)).otherwise(
        F.struct(one.alias("new"), (one != found).cast("int").alias("n")))


def pseudonymise(documents: DataFrame, key: str, column: str = "text", count: str | None = "n_pseudonyms") -> DataFrame:
    """Replace the personal data in ``column`` by pseudonyms that depend on the secret ``key``.

    All other columns and rows stay. ``count`` names a new column with the number of replaced values (one
    of that name is replaced; None adds none). Null texts stay null, with the count 0."""
    text = F.col(column)
    old = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    rows = documents.withColumn("_new", F.when(text.rlike(ANY), F.transform(old, lambda x: new_value(x, key))))
    between = F.split(text, ANY, -1)
    pieces = F.zip_with(between, "_new", lambda a, b: F.concat(a, F.coalesce(b["new"], F.lit(""))))
    rows = rows.withColumn(column, F.when(F.col("_new").isNull(), text).otherwise(F.array_join(pieces, "")))
    if count:
        changed = F.aggregate("_new", F.lit(0), lambda n, x: n + x["n"])
        rows = rows.withColumn(count, F.when(F.col("_new").isNull(), 0).otherwise(changed).cast("long"))
    return rows.drop("_new")
