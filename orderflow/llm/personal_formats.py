"""PII formats: how each is detected, validated, encoded as numbers and formatted back to text."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.llm.frames import let

# Avoid matching inside a longer number, such as a decimal or a version string.
_START = r"(?<![0-9][.-])"
_END = r"(?![A-Za-z0-9]|[.-][0-9])"


def interleave(separators: Column, values: Column) -> Column:
    """Concatenate alternating separators and values into a string, starting with a separator."""
    return F.concat_ws(
        "", F.zip_with(separators, values, lambda a, b: F.concat_ws("", a, b))
    )


def _extract_all(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0)


def _extract_digit_array(value: Column) -> Column:
    return _extract_all(value, "[0-9]").cast("array<long>")


def _replace_digits(template: Column, digits: Column) -> Column:
    return interleave(F.split(template, "[0-9]"), digits.cast("array<string>"))


def _make_cipher_input(numbers: Column, radixes: Column, tweak: Column | str) -> Column:
    return F.struct(
        numbers.cast("array<long>").alias("numbers"),
        radixes.cast("array<long>").alias("radixes"),
        F.lit(tweak).alias("tweak"),
    )


class PiiFormat:
    """Base PII format. By default, permutes all digits except the first `head` and last `tail`."""

    kind: str
    pattern: str
    head = 0
    tail = 0

    def is_valid(self, value: Column) -> Column:
        """Validate a match of `pattern` with checks that a regex cannot express."""
        return F.lit(True)

    def read(self, value: Column) -> Column:
        """Parse `value` into `numbers`, their `radixes` and a `tweak` selecting the permutation."""
        count = F.size(_extract_digit_array(value)) - self.head - self.tail
        digits_to_permute = F.slice(_extract_digit_array(value), self.head + 1, count)
        return _make_cipher_input(
            digits_to_permute, F.array_repeat(F.lit(10), count), self.kind
        )

    def write(self, value: Column, numbers: Column) -> Column:
        """Substitute `numbers` into `value`, preserving its format."""
        return _replace_digits(
            value, F.concat(F.slice(_extract_digit_array(value), 1, self.head), numbers)
        )


class Email(PiiFormat):
    """Email address. Permutes the local part's letters and digits case-insensitively.

    Letter case and the domain are preserved.
    """

    kind = "email"
    pattern = r"[\p{L}0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}"

    @staticmethod
    def _characters(value: Column) -> Column:
        return _extract_all(F.substring_index(value, "@", 1), "[A-Za-z0-9]")

    @staticmethod
    def _first_of_class(character: Column) -> Column:
        return F.ascii(
            F.when(character >= "a", "a").when(character >= "A", "A").otherwise("0")
        )

    def read(self, value: Column) -> Column:
        characters = self._characters(value)
        return _make_cipher_input(
            F.transform(
                characters, lambda char: F.ascii(char) - self._first_of_class(char)
            ),
            F.transform(characters, lambda char: F.when(char >= "A", 26).otherwise(10)),
            F.lower(F.substring_index(value, "@", -1)),
        )

    def write(self, value: Column, numbers: Column) -> Column:
        characters = F.zip_with(
            self._characters(value),
            numbers,
            lambda char, n: F.char(self._first_of_class(char) + n),
        )
        return interleave(
            F.split(value, F.lit("[A-Za-z0-9]"), F.size(numbers) + 1), characters
        )


class PaymentCard(PiiFormat):
    """Payment card number with a valid Luhn checksum. Preserves the first (network) digit."""

    kind = "card"
    pattern = (
        _START + r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})" + _END
    )
    head = 1
    tail = 1

    @staticmethod
    def _check_digit(digits: Column) -> Column:
        def apply_luhn_weight(digit: Column, index: Column) -> Column:
            doubled = F.when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
            return F.when(index % 2 == 0, doubled).otherwise(digit)

        terms = F.transform(F.reverse(digits), apply_luhn_weight)
        return F.pmod(
            -F.aggregate(terms, F.lit(0).cast("long"), lambda acc, x: acc + x),
            F.lit(10),
        )

    def is_valid(self, value: Column) -> Column:
        digits = _extract_digit_array(value)
        return self._check_digit(
            F.slice(digits, 1, F.size(digits) - 1)
        ) == F.element_at(digits, -1)

    def write(self, value: Column, numbers: Column) -> Column:
        digits = F.concat(F.slice(_extract_digit_array(value), 1, self.head), numbers)
        return _replace_digits(value, F.array_append(digits, self._check_digit(digits)))


class BankAccount(PiiFormat):
    """IBAN with valid check digits. Preserves all letters, including the country code."""

    kind = "iban"
    pattern = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?" + _END
    head = 2

    @staticmethod
    def _remainder(value: Column) -> Column:
        def update_mod97(remainder: Column, character: Column) -> Column:
            return (
                F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast(
                    "int"
                )
                % 97
            )

        rotated = F.regexp_replace(value, "^(.{4})(.*)$", "$2$1")
        return F.aggregate(_extract_all(rotated, "[A-Z0-9]"), F.lit(0), update_mod97)

    def is_valid(self, value: Column) -> Column:
        return (self._remainder(value) == 1) & F.substring(value, 3, 2).between(
            "02", "98"
        )

    def write(self, value: Column, numbers: Column) -> Column:
        def set_check_digits(account: Column) -> Column:
            return F.overlay(
                account, F.format_string("%02d", 98 - self._remainder(account)), 3
            )

        return let(
            _replace_digits(value, F.concat(F.lit([0, 0]), numbers)), set_check_digits
        )


class NorthAmericanPhone(PiiFormat):
    """Ten-digit phone number with an area code starting with 2-9 and an optional country code 1."""

    kind = "phone"
    pattern = (
        _START
        + r"(?:(?:\+?1[ .-]?)?(?:\([2-9]\d\d\)[ .-]?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}|\+1[2-9]\d{9})"
        + _END
    )

    def read(self, value: Column) -> Column:
        digits = F.slice(_extract_digit_array(value), -10, 10)
        numbers = F.transform(
            digits, lambda n, index: F.when(index == 0, n - 2).otherwise(n)
        )
        return _make_cipher_input(numbers, F.lit([8] + [10] * 9), self.kind)

    def write(self, value: Column, numbers: Column) -> Column:
        country_code = F.slice(
            _extract_digit_array(value), 1, F.size(_extract_digit_array(value)) - 10
        )
        digits = F.transform(
            numbers, lambda n, index: F.when(index == 0, n + 2).otherwise(n)
        )
        return _replace_digits(value, F.concat(country_code, digits))


class InternationalPhone(PiiFormat):
    """Phone number with a `+` prefix and 8-15 digits. Preserves the first two (region) digits."""

    kind = "international_phone"
    pattern = r"\+[1-9](?:[ ().-]{0,2}\d){7,14}" + _END
    head = 2


class SocialSecurityNumber(PiiFormat):
    """US SSN with an area of 001-899 (excluding 666) and nonzero group and serial numbers."""

    kind = "ssn"
    pattern = _START + r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}" + _END

    def read(self, value: Column) -> Column:
        area, group, serial = (F.split(value, "-")[i].cast("long") for i in range(3))
        numbers = F.array(
            area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1
        )
        return _make_cipher_input(numbers, F.lit([898, 99, 9999]), self.kind)

    def write(self, value: Column, numbers: Column) -> Column:
        area = numbers[0] + F.when(numbers[0] >= 665, 2).otherwise(1)
        return F.format_string("%03d-%02d-%04d", area, numbers[1] + 1, numbers[2] + 1)


class IpAddress(PiiFormat):
    """IPv4 address. Preserves the number of digits in each octet."""

    kind = "ip"
    pattern = _START + r"\.".join([r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"] * 4) + _END

    @staticmethod
    def _by_width(value: Column, choices: list[int]) -> Column:
        return F.transform(
            F.split(value, r"\."), lambda octet: F.lit(choices)[F.length(octet) - 1]
        )

    def read(self, value: Column) -> Column:
        octets = F.split(value, r"\.")
        lower_bounds = self._by_width(value, [0, 10, 100])
        numbers = F.zip_with(
            octets, lower_bounds, lambda octet, low: octet.cast("long") - low
        )
        return _make_cipher_input(
            numbers, self._by_width(value, [10, 90, 156]), self.kind
        )

    def write(self, value: Column, numbers: Column) -> Column:
        octets = F.zip_with(
            numbers, self._by_width(value, [0, 10, 100]), lambda n, low: n + low
        )
        return F.concat_ws(".", octets.cast("array<string>"))


class CalendarDate(PiiFormat):
    """Valid date in 1900-2099 in the given `layout`. Its pseudonym is the same across layouts."""

    first_day = date(1900, 1, 1)
    # The range 1900-2099 contains exactly 17 * 4297 days.
    radixes = (17, 4297)

    def __init__(self, kind: str, layout: str):
        self.kind, self.layout = kind, layout
        regex = (
            layout.replace(".", r"\.")
            .replace("dd", "[0-3][0-9]")
            .replace("MM", "[01][0-9]")
        )
        self.pattern = (
            _START + regex.replace("yyyy", "(?:19|20)[0-9]{2}") + f"(?:(?=T)|{_END})"
        )

    def is_valid(self, value: Column) -> Column:
        return self._day(value).isNotNull()

    def _day(self, value: Column) -> Column:
        fields = [
            F.substring(value, self.layout.index(field) + 1, len(field))
            for field in ("yyyy", "MM", "dd")
        ]
        return F.datediff(
            F.concat_ws("-", *fields).try_cast("date"), F.lit(self.first_day)
        )

    def read(self, value: Column) -> Column:
        day, radix = self._day(value), self.radixes[1]
        return _make_cipher_input(
            F.array(F.floor(day / radix), day % radix), F.lit([*self.radixes]), "date"
        )

    def write(self, value: Column, numbers: Column) -> Column:
        day = (numbers[0] * self.radixes[1] + numbers[1]).cast("int")
        iso_date = F.date_add(F.lit(self.first_day), day).cast("string")
        replacement = (
            self.layout.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
        )
        return F.regexp_replace(iso_date, "(.+)-(.+)-(.+)", replacement)


# If two formats match at the same position, the one listed first takes precedence.
FORMATS = (
    Email(),
    BankAccount(),
    PaymentCard(),
    NorthAmericanPhone(),
    InternationalPhone(),
    SocialSecurityNumber(),
    IpAddress(),
    CalendarDate("iso_date", "yyyy-MM-dd"),
    CalendarDate("us_date", "MM/dd/yyyy"),
    CalendarDate("dotted_date", "dd.MM.yyyy"),
)
