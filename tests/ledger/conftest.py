from datetime import date

import pytest

from tests.support import write_tables

EXPENSE = 1
INCOME = 2
EXPENSE_AGAIN = 3
LOOK_ALIKE = 4
BOTH, INCOME_ONLY, FOREIGN, OTHER_ENTITY, TOO_LONG, MISTYPED = (
    letter * 17 for letter in "ABCDEЖ"
)


def make_posting(posting_id, account_id, **changes):
    defaults = {
        "operation_id": 1,
        "company_id": 1,
        "op_date": date(2023, 2, 1),
        "ext_status": 0,
    }
    return {"posting_id": posting_id, "account_id": account_id, **defaults, **changes}


@pytest.fixture(scope="session")
def odd_ledger(tmp_path_factory) -> str:
    """Write a ledger with one posting per edge case of the matching rule and return its directory."""
    property_values = [
        (9, EXPENSE, "BalanceUnits", f"xxx{BOTH}"),
        (7, EXPENSE_AGAIN, "BalanceUnits", f"yyy{BOTH}"),
        (7, EXPENSE_AGAIN, "BalanceUnits", f"yyy{BOTH}"),
        (3, INCOME, "BalanceUnits", f"xxx{BOTH}"),
        (3, INCOME, "BalanceUnits", f"xxx{INCOME_ONLY}"),
        (20, EXPENSE, "BalanceUnits", f"xxx{FOREIGN}"),
        (4, EXPENSE, "balanceunits", f"xxx{OTHER_ENTITY}"),
        (4, LOOK_ALIKE, "BalanceUnits", f"xxx{OTHER_ENTITY}"),
        (4, EXPENSE, "BalanceUnits", f"xxx{TOO_LONG}E"),
        (5, EXPENSE, "BalanceUnits", "abc"),
        (5, INCOME, "BalanceUnits", None),
        (5, INCOME, "BalanceUnits", f"xxx{MISTYPED[1:]}"),
        (6, INCOME, "BalanceUnits", f"xxx{MISTYPED[1:]}🛠"),
        (6, INCOME, "BalanceUnits", f"xxx🛠{MISTYPED[2:]}🛠"),
        (404, 404, "BalanceUnits", "x"),
    ]
    account_numbers = [
        BOTH + "123",
        INCOME_ONLY,
        FOREIGN,
        OTHER_ENTITY,
        TOO_LONG + "E",
        "",
        None,
        MISTYPED,
    ]
    return write_tables(
        tmp_path_factory.mktemp("ledger"),
        companies=[(1, 'Б 100% "%s"'), (2, None), (3, "Z"), (4, "Z"), (5, " a")],
        doc_props=[
            (EXPENSE, "Структура расходов"),
            (INCOME, "Структура доходов"),
            (EXPENSE_AGAIN, "Структура расходов"),
            (LOOK_ALIKE, "Структура доходов "),
            (5, None),
        ],
        accounts=[
            *((i, number, 1) for i, number in enumerate(account_numbers, 1)),
            (9, BOTH, 0),
            (10, BOTH, None),
        ],
        balance_units=[
            (3, 1),
            (4, 1),
            (5, 1),
            (6, 1),
            (7, 1),
            (9, 1),
            (20, 2),
            (30, 404),
        ],
        prop_values=[
            (i, unit_id, prop_id, 2, entity, text)
            for i, (unit_id, prop_id, entity, text) in enumerate(property_values)
        ],
        operations=[(1, " A", None, date(2023, 2, 1)), (2, None, "7", None)],
        postings=[
            make_posting(1, 1, op_date=date(2023, 1, 1), unit_credit=20),
            *(make_posting(account_id, account_id) for account_id in range(2, 7)),
            make_posting(7, 7, operation_id=404),
            make_posting(8, 8, operation_id=2),
            make_posting(9, 9),
            make_posting(10, 10),
            make_posting(11, 1, op_date=date(2022, 12, 31)),
            make_posting(12, 1, op_date=None),
            make_posting(13, 1, ext_status=2),
            make_posting(14, 1, ext_status=None),
            make_posting(15, 1, unit_debit=9, unit_credit=404),
            make_posting(16, 1, unit_debit=20, unit_credit=20),
            make_posting(17, 1, company_id=404),
            make_posting(18, None),
            make_posting(19, 404),
            make_posting(20, 3, company_id=2, unit_credit=20),
        ],
        trace_log=[
            (5, date(2023, 1, 1), 1, "FILL_BALUNIT", "c", "before any header", None),
            (4, date(2023, 1, 1), 2, "FILL_BALUNIT", "c", "==", None),
            (2, date(2023, 1, 2), 0, "FILL_BALUNIT", "c", "==two\nlines==", None),
            (3, date(2023, 1, 2), 0, "FILL_BALUNIT", "c", None, None),
            (1, date(2023, 1, 1), 0, "fill_balunit", "c", "==x==", 3),
            (6, date(2023, 1, 1), 0, None, None, "==x==\n", 3),
        ],
    )
