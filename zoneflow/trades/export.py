"""The format of the broker's transaction export."""

from zoneflow.sources.csv_files import CsvFormat

CSV_FORMAT = CsvFormat(separator=";")

# Maps the export's header names, in file order, to bronze column names. In English they are: status,
# instrument name, updated on, transaction type, quantity and amount.
COLUMNS = {
    "Status": "status",
    "Instrument navn": "instrument_navn",
    "Opdateret den": "opdateret_den",
    "Transaktionstype": "transaktionstype",
    "Antal": "antal",
    "Total": "total",
}
HEADER = CSV_FORMAT.separator.join(COLUMNS)

# Source values for the completed status and the buy and sell transaction types.
COMPLETED = "Gennemført"
BUY = "Køb"
SELL = "Salg"
