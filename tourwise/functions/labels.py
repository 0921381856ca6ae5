"""Display labels used by the dashboard marts (Russian, as the dashboards show them)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names, January to December.
MONTHS_RU: tuple[str, ...] = (
    "Январь", "Февраль", "Март", "Апрель", "Май", "Июнь",
    "Июль", "Август", "Сентябрь", "Октябрь", "Ноябрь", "Декабрь",
)
# Register list codes 0-4 of an operator profile.
LIST_LABELS: dict[int, str] = {
    0: "Туроператоры",
    1: "Фрахтователи",
    2: "Вышедшие туроператоры",
    3: "Приостановившиеся деятельность",
    4: "Скрытые",
}
NO_DATA = "Нет данных"            # "no data"
UNKNOWN_BIN = "Неизвестный БИН"   # "unknown business number"
UNKNOWN_ORGS = "Неизвестные"      # "unknown"
UNKNOWN_CITY = "Неизвестный город"  # "unknown city"
YES = "Да"
NO = "Нет"
MANUAL_ENTRY = "Ручной ввод"      # "manual entry"
CABINET = "Кабинет"               # "cabinet" (the agency's web account)
NO_LINK = "Нет ссылки"            # "no link"


def month_name_ru(d: Column) -> Column:
    """Russian month name of a date; NULL for a NULL date."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTHS_RU]), F.month(d))


def month_name_ru_or_december(d: Column) -> Column:
    """As :func:`month_name_ru`, but a NULL date reads as December, as one dashboard shows it."""
    return F.coalesce(month_name_ru(d), F.lit(MONTHS_RU[-1]))


def list_label(c: Column) -> Column:
    out = None
    for code, label in LIST_LABELS.items():
        out = (F.when(c == code, F.lit(label)) if out is None else out.when(c == code, F.lit(label)))
    return out


def yes_no(c: Column) -> Column:
    """'Да' for 1, 'Нет' otherwise (NULL included)."""
    return F.when(c == 1, F.lit(YES)).otherwise(F.lit(NO))


def display_date(d: Column) -> Column:
    """dd.mm.yyyy."""
    return F.date_format(d, "dd.MM.yyyy")
