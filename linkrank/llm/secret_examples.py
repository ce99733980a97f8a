"""Labelled findings to learn from: made-up strings of the shapes that secrets and look-alikes have.

No string here was ever in use. Each finding is a candidate with the text around
it and whether it is a secret. Findings from reviews of one's own corpus have the
same form and can be added.
"""

from __future__ import annotations

import random
import string
import uuid

#: Words that are common in names of things in code and prose.
WORDS = (
    "account action admin amount application archive array backup base batch block board body book branch browser buffer build button "
    "cache call center change channel check child class clean click client cloud code color column command common compute config connect "
    "content control copy core count create current custom data date default delete deploy design detail device direct document domain "
    "download driver edit email empty enable engine entry error event example export feature field file filter final find first folder font "
    "form format forum frame from function general global graph green group guide handle head height hidden history home host image import "
    "index info input install item java join label language large last layout level library light line link list local location login machine "
    "mail main manager market master member memory menu message method mobile mode model module month name network news node note number object "
    "office online open option order output package page panel parent part path payment people phone place player plugin point policy port post "
    "price print private process product profile project public query random read record release remote report request reset resource response "
    "result return review right root sample save schedule schema scope screen script search section select sender server service session "
    "setting share simple single site size small social source space start state static status step stop storage store stream string style "
    "summary support switch system table target task team template temp test text thread time title tool total track training transfer tree "
    "type union unit update upload user utils valid value version video view wait week width window word work world year"
).split()
ASKS = ("token", "secret", "api_key", "apikey", "password", "passwd", "pass", "pwd", "access_key", "client_secret", "auth", "credentials", "private_key")
OTHERS = ("commit", "sha256", "checksum", "digest", "etag", "revision", "id", "uuid", "file", "see", "version", "the", "and", "url", "build", "at")


def labelled_findings(n: int = 6000, seed: int = 1) -> list[tuple[str, str, str, bool]]:
    """``n`` findings: text before, candidate, text after, whether it is a secret."""
    rng = random.Random(seed)
    some = lambda letters, k: "".join(rng.choice(letters) for _ in range(k))
    word, base64 = lambda: rng.choice(WORDS), string.ascii_letters + string.digits + "+/"
    hexes, plain = "0123456789abcdef", string.ascii_letters + string.digits
    # These have a form of their own, so they are secrets whatever stands before them.
    issued = (
        lambda: "AKIA" + some(string.ascii_uppercase + string.digits, 16),
        lambda: rng.choice(["ghp_", "gho_", "glpat-", "sk_live_", "xoxb-", "npm_"]) + some(plain, rng.choice([20, 24, 36])),
        lambda: "eyJ" + some(plain, 30) + "." + some(plain, 60) + "." + some(plain, 43),
        lambda: "-----BEGIN PRIVATE KEY-----" + some(base64, 600) + "-----END PRIVATE KEY-----",
    )
    secrets = (
        *issued,
        lambda: some(hexes, rng.choice([32, 40, 40, 64])),
        lambda: some(base64, rng.choice([24, 40, 44, 64])) + rng.choice(["", "", "=", "=="]),
        lambda: some(plain + "_-", rng.randint(16, 48)),
        lambda: some(plain, rng.randint(10, 14)),
    )
    others = (
        lambda: some(hexes, rng.choice([8, 12, 32, 40, 64])),
        lambda: str(uuid.UUID(int=rng.getrandbits(128))),
        lambda: "/".join([word(), word(), word() + str(rng.randint(1, 99)) + "." + rng.choice(["py", "html", "png"])]),
        lambda: "_".join([word(), word(), str(rng.randint(1, 2030))]),
        lambda: f"{word()}{rng.randint(0, 9)}.{word()}.{rng.choice(['com', 'org', 'net'])}",
        lambda: f"{rng.randint(2000, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}T{rng.randint(10, 23)}",
        lambda: "-".join([word(), word(), f"{rng.randint(0, 9)}.{rng.randint(0, 20)}.{rng.randint(0, 9)}"]),
        lambda: "".join(w.capitalize() for w in (word(), word(), word())) + str(rng.randint(1, 9)),
        lambda: "x" * rng.randint(8, 30) + str(rng.randint(0, 9)),
        lambda: word() + some("0123456789", rng.randint(4, 9)),
    )
    ordinal = lambda: f"{rng.randint(1, 99)}{rng.choice(['', 'th', 's'])}"
    compounds = (
        lambda: "-".join([word(), ordinal(), word()]),
        lambda: "-".join([some(string.ascii_lowercase, rng.randint(2, 8)), ordinal(), some(string.ascii_lowercase, rng.randint(3, 8))]),
        lambda: "-".join([some(string.ascii_uppercase, rng.randint(3, 5)), ordinal(), word()]),
    )
    found = []
    for _ in range(n // 12):  # prose, where words such as "secret" ask for nothing
        found.append((f"{word()} the {rng.choice((*ASKS, word()))} {rng.choice(['of', 'was', 'for', ''])} ".replace("  ", " "), rng.choice(compounds)(), f" {word()}", False))
    for _ in range(n // 40):  # a password within an address
        found.append((f"{word()} {word()}://{word()}:", some(plain, rng.randint(10, 24)), f"@{word()}", True))
    for _ in range(n - len(found)):
        is_secret = rng.random() < 0.5
        kind = rng.choice(secrets if is_secret else others)
        candidate = kind()
        asked = rng.random() < 0.5 if kind in issued else is_secret or rng.random() < 0.1 and not set(candidate) <= set(hexes)
        name = rng.choice(ASKS if asked else (*OTHERS, word()))
        before = f"{word()} {word()} {name}{rng.choice([' = ', '=', ': ', ' ', ' := ', '&&& =*** '])}{rng.choice(['', chr(34), chr(39)])}"
        if rng.random() < 0.2:  # text may be all capitals
            before, candidate = before.upper(), candidate.upper()
        found.append((before, candidate, rng.choice(["", '"', "'", ";"]) + " " + word(), is_secret))
    return found
