"""The tax authority's labels for statuses, tax categories and debtor types."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Status names are matched exactly: variants such as "Paga em Juízo" are distinct statuses.
IN_COLLECTION = "Cobrança"
CANCELLED = "Cancelada"
PAID = "Paga"

# Maps each tax category to a LIKE pattern on the nature name. The first match wins.
CATEGORY_PATTERNS = {
    "IPTU": "IPTU%",
    "ISS": "ISS%",
    "Multas": "%MULTA%",
    "ITBI": "ITBI%",
    "Taxas": "%TAXA%",
}
OTHER_CATEGORY = "Outros"

# Debtor labels: the default for a missing name, and the two person types.
UNIDENTIFIED = "Não Identificado"
INDIVIDUAL = "PF"
COMPANY = "PJ"


def tax_category(nature_name: Column) -> Column:
    """Map a nature name to its tax category, ignoring case."""
    matches = [
        when(nature_name.ilike(pattern), label)
        for label, pattern in CATEGORY_PATTERNS.items()
    ]
    return coalesce(*matches, lit(OTHER_CATEGORY))


def is_paid(status_name: Column) -> Column:
    """Check whether the status is paid; false for null."""
    return status_name.eqNullSafe(PAID)


def is_settled(status_name: Column) -> Column:
    """Check whether collection has ended by payment or cancellation; false for a null status."""
    return is_paid(status_name) | status_name.eqNullSafe(CANCELLED)


def debtor_name(name: Column) -> Column:
    return coalesce(name, lit(UNIDENTIFIED))


def person_type(cpf: Column) -> Column:
    """Classify a debtor as an individual if they have a personal tax number (CPF), otherwise as a company."""
    return when(cpf.isNotNull(), INDIVIDUAL).otherwise(COMPANY)


def document_text(cpf: Column, cnpj: Column) -> Column:
    """Return the personal tax number (CPF), falling back to the company one (CNPJ), as an unpadded string."""
    return coalesce(cpf, cnpj).cast("string")
