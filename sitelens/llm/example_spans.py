"""Small invented texts from which the search for personal data learns forms that strict patterns miss.

Each # stands for a digit; all numbers and addresses are made up.
"""

from __future__ import annotations

import random

PERSONAL = {
    "phone": (
        ("(###) ###-####", "###-###-####", "### ### ####", "0### ######", "0##/#######", "0## ## ## ## ##", "###.###.####"),
        ("Call me at {} after six.", "phone: {}", "Tel. {}, ask for Ann", "My mobile is {} if you need it", "Fax {} or write", "contact us on {} any day", "Telefon: {}"),
    ),
    "card": (
        ("3### ###### #####", "####.####.####.####", "3##############", "####/####/####/####"),
        ("card number {} is mine", "I paid with my Visa {} today", "credit card: {}", "Charge the card {} please", "pay by card {}, thanks"),
    ),
    "email": (
        ("ann##@localhost", "jörg.ß##@müller", "root##@mailhost"),
        ("Write to {} soon", "mail: {}", "contact {} for more", "my e-mail is {} now", "It came from {} today"),
    ),
}
OTHER = (
    ("202#-0#-1# 1#:##", "#######", "##########", "19## - 20##", "1#/0#/20## 0#", "#.#.#.#.#", "############", "978-#-##-######-#", "###,###,###", "#### #### ##", "### ### ###", "###-###-####", "#############", "################"),
    ("on {} we met", "order {} was sent", "id={}", "The sum of {} was too high", "version {} is out", "see {} for the figures", "ISBN {}", "between {} people", "row {} of the table", "it took {} steps", "{} units were sold", "serial number {}"),
)
COPIES = 3


def _with_check_digit(value: str) -> str:
    """`value` with its last digit set so that the checksum of card numbers holds."""
    digits = [int(c) for c in value if c.isdigit()][-2::-1]
    total = sum(digits[1::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[::2])
    return value[:-1] + str(-total % 10)


def example_rows() -> list[tuple[int, str, str | None, int, int]]:
    """(number, text, kind, start, end) of each text; those without personal data have no kind."""
    rng, rows = random.Random(1), []
    for kind, (forms, sentences) in [*PERSONAL.items(), (None, OTHER)]:
        for sentence in sentences:
            for form in forms * COPIES:
                value = "".join(str(rng.randint(0, 9)) if c == "#" else c for c in form)
                if kind == "card":
                    value = _with_check_digit(value)
                start = sentence.index("{}")
                rows.append((len(rows), sentence.replace("{}", value), kind, start, start + len(value)))
    return rows
