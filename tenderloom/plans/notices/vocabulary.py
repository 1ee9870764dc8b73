"""Mappings from the worksheet's Dutch labels to standard codes and descriptions."""

OCID_PREFIX = "ocds-1l04xe-"

# Source label to standard code.
CATEGORIES = {"Leveringen": "goods", "Werken": "works", "Diensten": "services"}
AWARD_CRITERIA = {
    "Beste prijs-kwaliteit verhouding": "ratedCriteria",
    "Laagste prijs": "priceOnly",
}
METHODS = {
    "Openbaar": "open",
    "Niet-openbaar": "selective",
    "Innovatiepartnerschap": "selective",
    "Concurrentiegerichte dialoog": "selective",
    "Mededingingsprocedure met onderhandeling": "selective",
    "Onderhandse procedure": "limited",
    "Onderhandeling zonder bekendmaking": "limited",
}
RESERVATIONS = {"Sociale werkplaats en ondernemers": "shelteredWorkshop"}

# A valid procedure type that involves no purchase, so it has no procurement method.
MARKET_CONSULTATION = "Marktconsultatie"

# Values of the ``nature`` column that set a tender technique flag.
FRAMEWORK_AGREEMENT = "Raamovereenkomst"
DYNAMIC_PURCHASING = "Instellen van dynamisch aankoopsysteem (DAS)"

# Placeholder for an unknown amount.
UNKNOWN = "Onbekend"

# Published descriptions of whether bidders may attend the bid opening.
OPENING_CLOSED = "Personen (ondernemers) kunnen niet aanwezig zijn bij de opening van aanmeldingen/inschrijvingen"
OPENING_PUBLIC = "Personen (ondernemers) mogen aanwezig zijn bij de opening van inschrijvingen/aanbiedingen"

# The two buyer classification schemes and the four bid statistic measures, in array index order.
BUYER_SCHEMES = ("TED_CA_TYPE", "COFOG")
BID_VALUE_MEASURES = ("lowestValidBidValue", "highestValidBidValue")
BID_COUNT_MEASURES = ("requests", "electronicBids")
