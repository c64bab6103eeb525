"""Secrets in texts: candidate strings, judged by a random forest.

Candidates are runs of key-like characters that do not read like plain words,
whatever is assigned to a name such as ``password``, and what has the form of a web token, a private key or a
password in a URL, each as a whole. Many are no secrets:
checksums, identifiers, paths, version strings, placeholders. The forest tells
them apart by length, character transitions, dictionary coverage, signs of a
path, and neighbouring words, as it learned from labelled findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.textbytes import LOWER, as_bytes, text_chunks

SHORTEST = 10
CONTEXT = 48
FINDING = "doc_id long, start long, value string, before string, after string, features array<double>"

_KEY = np.zeros(256, dtype=bool)
_KEY[[*range(48, 58), *range(65, 91), *range(97, 123), *b"+/_-"]] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_KINDS = np.full(256, 3, dtype=np.uint8)  # digit, upper case, lower case, other
_KINDS[48:58], _KINDS[65:91], _KINDS[97:123] = 0, 1, 2

SECRET_WORDS = ["token", "secret", "password", "passwd", "pwd", "key", "apikey", "credential", "auth", "bearer", "private"]
PASSWORD_WORDS = ["password", "passwd", "pwd", "pass", "passphrase", "pin", "secret"]
OTHER_WORDS = ["sha", "sha1", "sha256", "md5", "hash", "digest", "checksum", "commit", "revision", "uuid", "guid", "version",
               "build", "file", "path", "url", "example", "integrity", "etag", "id"]
# Words that fill names, paths and placeholders, but hardly ever a random string.
COMMON_WORDS = ["the", "and", "for", "test", "example", "sample", "your", "here", "change", "this", "insert", "replace", "file",
                "data", "user", "name", "home", "src", "lib", "usr", "local", "main", "http", "www", "com", "org", "html", "index",
                "image", "img", "version", "release", "build", "config", "default", "value", "string", "number", "key", "token",
                "secret", "password", "dummy", "null", "none", "page", "item", "list", "table", "report", "module", "class",
                "function", "service", "server", "client", "content", "static", "public", "license", "model", "update"]
_COMMON = re.compile("|".join(sorted(COMMON_WORDS, key=len, reverse=True)))
# Long words, identifiers and code that stand where secrets may.
PLAIN_WORDS = ["responsibility", "configuration", "international", "straightforward", "thoroughly", "knowledgeable", "acknowledgement",
               "subsequently", "architecture", "psychological", "developpement", "gouvernement", "anticonstitutionnellement",
               "Geschwindigkeit", "Rechtsschutzversicherung", "Zusammenhang", "Wissenschaft", "investigaciones", "desarrollo",
               "beschikbaarheid", "przedsiebiorstwo", "informazioni", "desenvolvimento", "JavaScript", "PostgreSQL", "TypeScript"]
PLAIN_VALUES = ["None", "null", "true", "false", "str", "string", "required", "optional", "''", "********", "<password>", "<your-token>",
                "${PASSWORD}", "$TOKEN", "{{ secret }}", "self.password", "os.environ", "os.getenv(", "get_password()", "request.headers",
                "config.get(", "args.token", "input(", "Enter your password", "must not be empty", "the", "a", "it", "see below", "value", "name"]
# Pairs of letters that make up most of ordinary words, and few of random strings.
_PAIRS = """th he in er an re nd at on nt ha es st en ed to it ou ea hi is or ti as te et ng of al de se le sa si ar ve ra ld ur
me ne wa ro li ri io co ic la el ll ma ta ch om ce ec us ss il ut ol ns ot rt tr ho no ly ac pe ct ca na ge em ir id ad ee em ow
so lo un po di am pr mo ai ie wh be su op ul iv ev ab im ag ig sh gh ht pl pa bl fi fo ef if ff ke ck ki ry ty mi mp ap ep pi pp
sp sc cr cl cu ci os ov av vi ex qu ay ey ui ue da do du rs rd rm rn rk rr ts tt tu up ub um od og ob sk sm sy ys mb ba bo bi bu
fe fa fu gr go ga gi ni nc ne nn nu lt ls lu ja js ka ko wi we wo ei au eu ug ud ye yo zi ze va vo ew oo oi ia oc ib""".split()
_ORDINARY = np.ones((256, 256), dtype=bool)
_ORDINARY[97:123, 97:123] = False
_ORDINARY[[ord(x[0]) for x in _PAIRS], [ord(x[1]) for x in _PAIRS]] = True

# What stands before an assignment or a quoted value, and the value.
_NAMED = re.compile(rb"(?i:%s)(?:s|[_A-Z0-9-][\w-]*)?[\"']?[ \t]*$" % "|".join(SECRET_WORDS).encode())
_VALUE = re.compile(rb"""[=>]*[ \t]*(?:"((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|["']?([^\s"']\S*))""")

# Secrets with a form of their own: what they begin with or stand behind, and the whole of them from there on.
_FORMS = [
    (b"-----BEGIN ", re.compile(
        rb"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
        rb"(?:(?:[^-]|-(?!----))*-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----|(?:(?:\s|\\n)*[A-Za-z0-9+/=]{16,})*)"
    )),
    (b"eyJ", re.compile(rb"eyJ[\w-]{5,}(?:\.[\w-]+){1,4}")),
    (b"://", re.compile(rb"""://[^\s/:@"'<>]*:([^\s/"'<>]+)@(?=[\w\[])""")),
]
# How keys of well-known services begin.
_KNOWN = re.compile(r"AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|sk_live_|sk_test_|sk-|xox[abprs]-|AIza|eyJ|-----BEGIN ")
_PASSWORD = re.compile(rf"(?i:{'|'.join(PASSWORD_WORDS)})[\"']?\s*[:=]?\s*[\"']?$")
_IN_URL = re.compile(r"://[^\s/:@]*:$")


def features(value: str, before: str, after: str) -> list[float]:
    """Numbers that describe a candidate and its surroundings."""
    data = np.frombuffer(value.encode(), dtype=np.uint8)
    size, kinds = len(data), _KINDS[data]
    digits, upper, lower, other = (np.bincount(kinds, minlength=4) / size).tolist()
    changes = int(np.count_nonzero(kinds[1:] != kinds[:-1])) / max(1, size - 1)
    each = np.bincount(data, minlength=256)
    counts = each[each > 0] / size
    small = LOWER[data]
    ordinary = int(np.count_nonzero(_ORDINARY[small[:-1], small[1:]])) / max(1, size - 1)
    words = re.findall(r"[a-z]+[0-9]*", before.lower())[-4:]
    near = lambda known: float(sum(any(k == w or (len(k) > 3 and k in w) for k in known) for w in words))
    return [
        float(size), changes, -float((counts * np.log2(counts)).sum()), digits, upper, lower, other,
        float(each[list(b"0123456789abcdefABCDEF")].sum()) / size,
        sum(len(w) for w in _COMMON.findall(value.lower())) / size,
        value.count("/") / size, value.count("-") / size, float(before[-1:] in "/.@:" and bool(before)), float(after[:1] in "/.@" and bool(after)),
        near(SECRET_WORDS), near(OTHER_WORDS), float(bool(re.search(r"[=:]\s*[\"']?$", before))), float(after[:1] in "\"'" and bool(after)),
        ordinary, float(bool(_PASSWORD.search(before))), float(bool(_KNOWN.match(value))), float(after[:1] == "@" and bool(_IN_URL.search(before))),
        float(bool(re.search(r"[A-Z]", value) and re.search(r"[a-z]", value) and re.search(r"[0-9]", value))),
    ]


def _assigned(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where the values begin and end that are quoted after, or assigned to, names of secrets."""
    raw, previous = data.tobytes(), np.append(np.uint8(0), data)[:-1]
    quoted = ((data == ord('"')) | (data == ord("'"))) & ((previous == ord(" ")) | (previous == ord("\t")))
    assigned = (data == ord("=")) | (data == ord(":"))
    marks = np.flatnonzero(quoted | assigned)
    docs = np.searchsorted(starts, marks, "right") - 1
    for at, is_assigned, low, high in zip(
        marks.tolist(), assigned[marks].tolist(), starts[docs].tolist(), starts[docs + 1].tolist(), strict=True
    ):
        if _NAMED.search(raw[max(low, at - CONTEXT) : at]):
            found = _VALUE.match(raw, at + is_assigned, high)
            if found:
                x, y = found.span(found.lastindex)
                if found.lastindex == 3:
                    y = x + len(found[3].rstrip(b"\"'`,;)}]>="))
                if y > x:
                    yield x, y


def _formed(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where secrets that have a form of their own begin and end."""
    raw = data.tobytes()
    for mark, form in _FORMS:
        at = raw.find(mark)
        while at >= 0:
            found = form.match(raw, at, int(starts[np.searchsorted(starts, at, "right")]))
            if found:
                yield found.span(found.lastindex or 0)
            at = raw.find(mark, max(at + 1, found.end() if found else 0))


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Key-like strings of every text (``FINDING``); ``start`` counts UTF-8 bytes."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text", 400_000):
            data, starts = as_bytes(chunk.column("text"))
            inside = _KEY[data]
            # Texts lie end to end, so runs also begin and end at their borders.
            border = np.zeros(len(data) + 1, dtype=bool)
            border[starts] = True
            begin = np.flatnonzero(inside & (border[:-1] | ~np.append(False, inside)[:-1]))
            end = np.flatnonzero(inside & (border[1:] | ~np.append(inside, False)[1:])) + 1
            digits = np.append(0, np.cumsum(_DIGIT[data]))
            letters = np.append(0, np.cumsum(_LETTER[data]))
            # Without a digit, random strings differ from words by odd pairs of letters or capitals inside.
            odd = np.append(0, np.cumsum(~_ORDINARY[LOWER[data[:-1]], LOWER[data[1:]]]))
            humps = np.append(0, np.cumsum((_KINDS[data[:-1]] == 2) & (_KINDS[data[1:]] == 1)))
            last = end - 1
            strange = (odd[last] - odd[begin] > 0.3 * (last - begin)) | (humps[last] > humps[begin])
            some = (end - begin >= SHORTEST) & (letters[end] > letters[begin]) & ((digits[end] > digits[begin]) | strange)
            rows, ids = [], chunk.column("doc_id").to_pylist()
            spans = {*zip(begin[some].tolist(), end[some].tolist(), strict=True), *_assigned(data, starts), *_formed(data, starts)}
            for x, y in sorted(spans):
                doc = int(np.searchsorted(starts, x, "right")) - 1
                low, high = int(starts[doc]), int(starts[doc + 1])
                value = data[x:y].tobytes().decode("utf-8", "ignore")
                before = data[max(low, x - CONTEXT) : x].tobytes().decode("utf-8", "ignore")
                after = data[y : min(high, y + CONTEXT)].tobytes().decode("utf-8", "ignore")
                rows.append((ids[doc], x - low, value, before, after, features(value, before, after)))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.list_(pa.float64()))
                yield pa.record_batch(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                    [x.split()[0] for x in FINDING.split(", ")],
                )

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(search, FINDING)


def starter_findings(count: int = 3000, seed: int = 1) -> list[tuple[str, str, str, bool]]:
    """Labelled findings ``(before, value, after, is_secret)`` to begin with; all of them are made up.

    They cover the usual formats of keys and of what is mistaken for keys.
    Findings that reviewers have labelled can be added or take their place.
    """
    rng = np.random.default_rng(seed)
    pick = lambda options: options[int(rng.integers(len(options)))]
    letters = "abcdefghijklmnopqrstuvwxyz"
    mixed = letters + letters.upper() + "0123456789"
    draw = lambda alphabet, size: "".join(pick(alphabet) for _ in range(size))
    names = lambda n, sep: sep.join(pick(COMMON_WORDS) for _ in range(n))
    found = []
    for i in range(count):
        quote, filler = pick(['"', "'", ""]), " ".join(draw(letters, int(rng.integers(2, 9))) for _ in range(3))
        if i % 2:
            value = pick([
                lambda: draw("0123456789abcdef", pick([32, 40, 48, 64])), lambda: draw(mixed, int(rng.integers(16, 72))),
                lambda: draw(mixed + "+/", pick([40, 43, 64])), lambda: draw(letters.upper() + "234567", pick([16, 20, 32])),
                lambda: pick(["sk_live_", "ghp_", "key-", "xoxb-", "AKIA"]) + draw(mixed, int(rng.integers(16, 40))),
            ])()
            value = pick([value, value, value.upper()])
            name = pick(SECRET_WORDS) if rng.random() < 0.5 else f"{pick(['api', 'access', 'client', 'db', 'my'])}_{pick(SECRET_WORDS)}"
            before = f"{filler} {pick([name, name.upper()])}{pick([' = ', '=', ': ', ' '])}{quote}"
            found.append((before, value, f"{quote} {filler}", True))
        else:
            kind, quote = int(rng.integers(6)), pick(['"', ""])
            value, before = [
                (draw("0123456789abcdef", pick([32, 40, 64])), f"{filler} {pick(OTHER_WORDS)}{pick([': ', ' ', '=', '-'])}{quote}"),
                ("-".join(draw("0123456789abcdef", n) for n in (8, 4, 4, 4, 12)), f"{filler} {pick(['id', 'uuid', 'request', 'token id'])}{pick([': ', '=', ' '])}{quote}"),
                (f"{names(3, '/')}/{draw('0123456789', 4)}", f"{filler} {pick(['in ', 'see ', '/', 'path='])}"),
                (f"{names(3, pick('-_'))}{draw('0123456789', int(rng.integers(1, 5)))}", f"{filler} {pick(['', pick(SECRET_WORDS) + ' = ', pick(OTHER_WORDS) + ': '])}{quote}"),
                (f"{draw('0123456789', 4)}-{draw('0123456789', 2)}-{draw('0123456789', 2)}T{draw('0123456789', 6)}Z", f"{filler} at "),
                (pick(["x", "X", "0", "1"]) * int(rng.integers(10, 40)) + pick(["x1", "a0"]), f"{filler} {pick(SECRET_WORDS)} = {quote}"),
            ][kind]
            found.append((before, value, f"{quote} {filler}", False))
    for i in range(count):
        quote, filler = pick(['"', "'", ""]), " ".join(pick(PLAIN_WORDS + COMMON_WORDS) for _ in range(3))
        named = f"{filler} {pick(['', 'db_', 'my_'])}{pick(SECRET_WORDS)}{pick([' = ', '=', ': '])}{quote}"
        if i % 2:
            value = pick([
                lambda: draw(letters + letters.upper(), int(rng.integers(12, 40))), lambda: draw(pick([letters, letters.upper()]), int(rng.integers(14, 33))),
                lambda: draw(mixed + "!@#$%^&*?.", int(rng.integers(8, 20))),
                lambda: pick(COMMON_WORDS).replace("a", "@").replace("o", "0") + draw("!#$%&*?", 1) + draw(mixed, int(rng.integers(3, 8))),
            ])()
            found.append((named, value, f"{quote} {filler}", True))
        else:
            value, before = pick([
                (pick(PLAIN_WORDS), f"{filler} "), ("".join(pick(COMMON_WORDS).title() for _ in range(3)), f"{filler} "),
                (names(3, pick("-_/")), pick([named, f"{filler} "])), (pick(PLAIN_VALUES), named), (pick(PLAIN_WORDS + COMMON_WORDS), named),
                (names(3, " "), named), (pick(COMMON_WORDS) + "".join(pick(COMMON_WORDS).title() for _ in range(2)), pick([named, f"{filler} "])),
            ])
            found.append((before, value, f"{quote} {filler}", False))
    web, base64 = mixed + "-_", mixed + "+/"
    # What stands before a harmless string must not name a secret.
    fillers = PLAIN_WORDS + [word for word in COMMON_WORDS if word not in SECRET_WORDS]
    invented = lambda: "".join(pick(_PAIRS) for _ in range(int(rng.integers(5, 9))))
    for i in range(count):
        filler = " ".join(pick([pick(fillers), invented()]) for _ in range(3))
        start = f"{filler}{pick([' ', ': ', ' (', chr(10)])}"
        url = f"{filler} {pick(['postgres', 'mysql', 'mongodb', 'amqp', 'redis', 'https', 'ftp'])}://{pick(['', *COMMON_WORDS])}:"
        host = f"@{pick(COMMON_WORDS)}.{pick(COMMON_WORDS)}:5432/{pick(COMMON_WORDS)}"
        password = f"{pick(['', 'db_', 'my '])}{pick(PASSWORD_WORDS)}"
        number = draw("0123456789", int(rng.integers(4, 13)))
        block = chr(10).join(draw(base64, 64) for _ in range(int(rng.integers(1, 6))))
        kind = f"{pick(['RSA ', 'EC ', 'OPENSSH ', 'ENCRYPTED ', ''])}PRIVATE KEY-----"
        if i % 2:
            before, value, after = pick([
                (start, f"eyJ{draw(web, int(rng.integers(12, 50)))}.eyJ{draw(web, int(rng.integers(12, 200)))}.{draw(web, 43)}", f" {filler}"),
                (start, f"-----BEGIN {kind}\n{block}\n-----END {kind}", f"\n{filler}"),
                (url, pick([draw(mixed, int(rng.integers(5, 24))), draw(letters, int(rng.integers(5, 14))), pick(COMMON_WORDS) + number[:4],
                            draw(mixed + "!#$%&*?.", int(rng.integers(6, 20)))]), host),
                (start, pick(["AKIA", "ASIA"]) + draw(letters.upper() + "0123456789", 16), f" {filler}"),
                (start, pick(["ghp_", "sk_live_", "xoxb-", "glpat-"]) + draw(mixed, int(rng.integers(20, 40))), f" {filler}"),
                (start, draw(base64, 40), f" {filler}"),
                (f'{filler} {pick(SECRET_WORDS)}{pick([" = ", "=", ": "])}"', draw("0123456789" * 2 + "abcdef", pick([32, 40, 64])), f'" {filler}'),
                (f"{filler} {pick([password, password.upper()])}{pick([': ', '=', ' = '])}", number, pick([f" {filler}", f"\n{filler}", ""])),
            ])
            found.append((before, value, after, True))
        else:
            before, value, after = pick([
                (url, pick(["${PASSWORD}", "********", "$DB_PASSWORD", "{password}", "xxxx"]), host),
                (f"{filler} {pick(['token', 'key', 'auth', 'tokens', 'keys'])}{pick([': ', '='])}", number[: int(rng.integers(1, 9))], f" {filler}"),
                (f"{filler} {password}_{pick(['length', 'count', 'min', 'max', 'id', 'days'])}=", number[: int(rng.integers(1, 4))], f" {filler}"),
                (start, draw("0123456789abcdef", pick([32, 40, 64])), f" {filler}"),
                (f"{filler} integrity=\"", f"{pick(['sha256', 'sha384', 'sha512'])}-{draw(base64, pick([43, 64, 86]))}", f"=\" {filler}"),
                (start, f"{names(2, pick(['-', '_', '/']))}{pick(['-', '_', '/'])}{pick(COMMON_WORDS).title()}{number[:4]}", f" {filler}"),
                (start, "".join(pick(COMMON_WORDS).title() for _ in range(4)) + number[:2], f" {filler}"),
                (start, invented().upper(), f" {filler}"), (start, invented().upper(), f" {filler}"), (start, pick([invented(), invented().title()]), f" {filler}"),
            ])
            found.append((before, value, after, False))
    return found


def train_secret_forest(spark: SparkSession, findings: list[tuple[str, str, str, bool]], seed: int = 1) -> RandomForestClassificationModel:
    """Fit the forest to labelled findings, a bounded list that reviewers keep."""
    rows = [(features(value, before[-CONTEXT:], after[:CONTEXT]), float(secret)) for before, value, after, secret in findings]
    training = spark.createDataFrame(rows, "features array<double>, label double").select(
        array_to_vector("features").alias("features"), "label"
    )
    return RandomForestClassifier(numTrees=30, maxDepth=8, seed=seed).fit(training)


def find_secrets(
    docs: DataFrame, forest: RandomForestClassificationModel, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Secrets of every text: ``doc_id, start, length, value, probability``.

    ``start`` and ``length`` count UTF-8 bytes; ``least`` is the lowest
    probability that counts as a secret. Null and empty texts, and texts without
    secrets, have no row; repeated rows are each answered; other columns are ignored.
    A key inside a longer secret has a row of its own.
    """
    judged = forest.transform(
        find_candidates(docs, id_col, text_col).withColumn("features", array_to_vector("features"))
    ).withColumn("probability", vector_to_array("probability")[1])
    return judged.where(F.col("probability") >= least).select(
        "doc_id", "start", F.octet_length("value").cast("long").alias("length"), "value", "probability"
    )


def redact_secrets(docs: DataFrame, forest: RandomForestClassificationModel, mark: str = "[secret]", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mark``; all rows and columns stay.

    Null and empty texts stay as they are. Of rows with one id, each loses the secrets of all of them.
    """
    secrets = find_secrets(docs, forest, id_col=id_col, text_col=text_col).groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct((-F.col("length")).alias("shorter"), "value"))).alias("secrets")
    )

    def masked(text: Column, value: Column) -> Column:
        # A short password may be part of other words, which stay.
        literal = F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![A-Za-z0-9])"))
        alone = F.regexp_replace(text, literal, F.lit(re.sub(r"([\\$])", r"\\\1", mark)))
        return F.when(F.length(value) < SHORTEST, alone).otherwise(F.replace(text, value, F.lit(mark)))

    # The whole row travels as one column, so that no name can clash.
    rows = docs.select(F.struct("*").alias("row"))
    text = F.col("row")[text_col]
    clean = F.when(F.col("secrets").isNull(), text).otherwise(F.aggregate("secrets", text, lambda kept, x: masked(kept, x["value"])))
    return rows.join(secrets, F.col("row")[id_col].cast("long") == F.col("doc_id"), "left").select(
        *[(clean if name == text_col else F.col("row")[name]).alias(name) for name in docs.columns]
    )
