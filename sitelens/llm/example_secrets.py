"""Small invented files from which the search for secrets learns forms that plain patterns miss.

All keys, passwords and names are made up; the random parts are drawn anew for each example.
"""

from __future__ import annotations

import random
import string
from typing import NamedTuple

LETTERS = string.ascii_letters + string.digits
LOWER = string.ascii_lowercase + string.digits
CAPITALS = string.ascii_uppercase + string.digits
BASE64 = LETTERS + "+/"

#: Each part in braces is an alphabet and a length; the rest stands as it is.
KEYS = (
    "ghp_{LETTERS:36}", "glpat-{LETTERS:20}", "sk_live_{LETTERS:24}", "sk-{LETTERS:48}", "xoxb-{DIGITS:12}-{LETTERS:24}",
    "AIza{LETTERS:35}", "eyJ{LETTERS:17}.eyJ{LETTERS:40}.{LETTERS:43}", "SG.{LETTERS:22}.{LETTERS:43}", "{BASE64:40}", "{BASE64:43}=",
    "{LETTERS:32}", "{LOWER:32}", "{LETTERS:20}", "{LOWER:24}", "{CAPITALS:25}", "npm_{LETTERS:36}", "{HEX:8}{LETTERS:16}",
)
PASSWORDS = (
    "Summer{DIGITS:4}!", "Tr0ub{DIGITS:1}dor&{DIGITS:1}", "{LETTERS:10}", "{LETTERS:12}", "{LETTERS:8}#{DIGITS:2}", "{LOWER:9}",
    "hunter{DIGITS:2}x", "Winter{DIGITS:2}", "pa55w0rd{DIGITS:2}", "Q{LOWER:5}!{LETTERS:4}", "s3cr3t{DIGITS:3}", "{LETTERS:14}",
)
KEY_PLACES = (
    "Authorization: Bearer {}", "use the api key {} for now", "our access key is {} until May", "X-Auth-Key: {}", "export DEPLOY_KEY {}",
    "the private key {} must not leak", "curl -H 'Authorization: Bearer {}' https://api.shop.test/v1", "signing key \"{}\"", "credentials {}",
    "-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----", "client key {}", "bot key: {}", "webhook key <{}>", "{}", "key={}", "auth {}",
)
PASSWORD_PLACES = (
    "the password is {} for all of them", "password {}", "my passcode {} still works", "log in as admin with {} please", "postgres://app:{}@db.shop.test/shop",
    "https://admin:{}@host.test/", "curl -u admin:{} https://host.test", "pwd {}", "mysql -u root -p{}", "Das Passwort lautet {} und gilt",
    "le mot de passe est {} merci", "la contraseña es {} ahora", "login admin, password {}", "Kennwort: {}", "passphrase '{}'", "user root pass {}",
)
OTHERS = (
    "order-{DIGITS:4}-{CAPITALS:6}", "IMG{DIGITS:8}.jpg", "{HEX:8}-{HEX:4}-{HEX:4}-{HEX:4}-{HEX:12}", "2024-0{DIGITS:1}-11T10:{DIGITS:2}:33Z",
    "v1.{DIGITS:1}.{DIGITS:2}-beta{DIGITS:1}", "{LOWER:6}.{DIGITS:2}@mail{DIGITS:1}.shop.test", "XK{DIGITS:4}B", "covid19", "{DIGITS:3}px",
    "https://www.shop.test/item{DIGITS:5}?ref=mail{DIGITS:2}", "+49 {DIGITS:3} {DIGITS:7}", "{DIGITS:16}", "Boeing737max", "DE{DIGITS:20}",
    "{HEX:12}", "utf8mb4_general_ci", "data{DIGITS:2}.parquet", "rfc{DIGITS:4}section{DIGITS:1}", "window.load{DIGITS:1}Handler", "abc{DIGITS:6}def", "x86_64linux",
)
OTHER_PLACES = (
    "your {} has been sent", "see {} for details", "id {}", "file: {}", "{}", "the item {} is out of stock", "version {} is out", "part number {}",
    "commit {} broke the build", "write to {} today", "checksum {}", "tracking number {} arrives soon", "Rechnung {} liegt bei", "reset your password at {}",
    "from {} to the end", "class \"{}\"", "({})", "name={}", "session {} of the fair", "licence plate {}", "la página {} no existe", "le dossier {} est vide",
)
PLAIN = (
    "forgot your password? click here to reset it", "the secret of a good soup is time", "a token of our thanks to everyone here", "password managers are useful for most people",
    "she kept the secret for many years", "enter your password twice to continue", "the key to success is practice", "api keys are listed on the next page",
    "Der Der Der Der Preis Der Stadt Wien Und Der Rest", "Home News Shop Contact Home News Shop Contact About Us", "no no no no no no no no no no",
    "TODAY ONLY!! INTERNATIONAL CHAMPIONSHIP!! EXTRAORDINARY PERFORMANCES,!! UNFORGETTABLE EVENINGS!! BE THERE!!",
    "great*** offers&&& internationally### recommended$$$ by%%% professionals&&& everywhere### today***",
    "Las responsabilidades internacionales. Straßenverkehrsordnung, Geschwindigkeitsbegrenzung und développement extraordinaire.",
    "das Geheimnis der Stadt bleibt ungelöst", "passwords must hold eight characters or more", "each token buys one ride on the tram", "pass the salt please, said the guest",
)
AROUND = (
    "We met on the market square in the morning and walked along the river.\n{}\nLater it rained, and everyone went home early.",
    "timeout = 30\nretries = 5\nhost = localhost;\n{}\nlog_level = info;\ncache = {{ size: 100 }}",
    "{}", "Hello all, {} and thank you for the help.",
    "BIG SALE TODAY!! SHOES, HATS AND COATS!! ALL MUST GO!!\n{}\nCOME IN!! NOBODY SELLS FOR LESS. CALL NOW!!",
)


COPIES = 3


class Example(NamedTuple):
    """A text, and where the secret in it begins and ends; both 0 if it holds none."""

    text: str
    begin: int
    end: int


def _drawn(form: str, rng: random.Random) -> str:
    alphabets = {"LETTERS": LETTERS, "LOWER": LOWER, "CAPITALS": CAPITALS, "BASE64": BASE64, "DIGITS": string.digits, "HEX": "0123456789abcdef"}
    out = form.split("{")
    for i, part in enumerate(out[1:], 1):
        name, rest = part.split(":", 1)
        length, rest = rest.split("}", 1)
        out[i] = "".join(rng.choices(alphabets[name], k=int(length))) + rest
    return "".join(out)


def _pairs() -> list[tuple[str, str, bool]]:
    secret = [(place, form, True) for places, forms in ((KEY_PLACES, KEYS), (PASSWORD_PLACES, PASSWORDS)) for place in places for form in forms]
    return secret + [(place, form, False) for place in OTHER_PLACES for form in OTHERS] + [(text, "", False) for text in PLAIN * 4]


def examples(kept_out: bool | None = None) -> list[Example]:
    """Every place with every form that fits it, set into small files.

    To measure on new forms and places, a fifth of them can be told apart: False leaves out
    every example with one of those, True gives only those examples in which both are.
    """
    rng, found = random.Random(1), []
    out = {x for group in (KEYS, PASSWORDS, OTHERS, KEY_PLACES, PASSWORD_PLACES, OTHER_PLACES) for x in group[3::5]}
    for place, form, secret in _pairs() * COPIES:
        value, around = _drawn(form, rng), AROUND[rng.randrange(len(AROUND))]
        new = (place in out) + (form in out)
        if kept_out is None or new == 2 * kept_out:
            begin = around.index("{}") + place.find("{}")
            text = around.replace("{}", place.replace("{}", value), 1).replace("{{", "{").replace("}}", "}")
            found.append(Example(text, begin, begin + len(value)) if secret else Example(text, 0, 0))
    return found
