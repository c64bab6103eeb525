"""Note layout settings.

A brokerage note is laid out one value per line. The extraction job finds
values by their position relative to fixed label lines; every such token is
a setting here so that another broker's layout can be described without
touching the job.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class NoteLayout:
    # Substring that identifies the broker; matched case-sensitively anywhere
    # in a line, so a line such as "HISTORICO" also matches.
    broker_token: str = "RICO"
    # Broker name stored for notes that contain the token.
    broker_name: str = "RICO"
    # Label line whose next line holds the trading date (DD/MM/YYYY).
    date_label: str = "Data pregão"
    # Market lines that open a trade.
    anchors: tuple[str, ...] = ("VISTA", "FRACIONARIO")
    # Observation marker lines that may sit between an asset name and its
    # quantity line; they are never taken as the asset name.
    markers: tuple[str, ...] = ("@", "@#", "N1", "N2", "NM", "ED", "EDJ", "EJ")
    # Fee labels; each fee's value is printed on the line just before its label.
    settlement_label: str = "Taxa de liquidação"
    emoluments_label: str = "Emolumentos"
    transfer_label: str = "Taxa de Transf. de Ativos"
    # Indicator that makes a trade a buy (debit); anything else is a sale.
    debit_indicator: str = "D"


DEFAULT_LAYOUT = NoteLayout()
