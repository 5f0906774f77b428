"""A plain sequential replay of purchase processing, used as the test oracle."""

from __future__ import annotations

import os

import pandas as pd

METHODS = {"CREDIT_CARD", "DEBIT_CARD", "TRANSFER"}
LIMIT = 10**12  # decimal(14,2) holds values below 10^12


def _none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _int(v):
    v = _none(v)
    return None if v is None else int(v)


def load(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def replay(root: str, order=("created_at", "request_id"), checks=True, always_open=False):
    """{request_id: (outcome, stock_before, status_before, final_price)}.

    With ``always_open`` every listing is active and never runs out.
    """
    req = load(root, "purchase_requests").drop_duplicates("request_id")
    listings = {r.item_id: r for r in load(root, "listings").itertuples()}
    members = set(load(root, "members").customer_id)
    taken = set(load(root, "purchases").order_number.dropna())
    req = req.sort_values(list(order))
    state = {}
    held = set()
    out = {}
    for r in req.itertuples():
        q = _int(r.quantity)
        number = _none(r.order_number)
        first_holder = number is not None and number not in held
        if number is not None:
            held.add(number)
        if q is not None and q <= 0:
            out[r.request_id] = ("INVALID_QUANTITY", None, None, None)
            continue
        if q is None and not checks:
            continue  # pure allocation serves only positive quantities
        item = listings.get(r.item_id)
        if item is None:
            out[r.request_id] = ("ITEM_NOT_FOUND", None, None, None)
            continue
        if r.item_id not in state:
            state[r.item_id] = [None, None] if always_open else [_int(item.stock_quantity), _none(item.status)]
        stock, status = state[r.item_id]
        price = _none(item.price)
        currency = _none(item.currency)
        buyer, seller = _int(r.buyer_id), _int(r.seller_id)
        total = final = None
        if q is not None and price is not None:
            total = q * price
            parts = [_none(r.shipping_cost), _none(r.taxes), _none(r.discount)]
            if all(p is not None for p in parts):
                final = total + parts[0] + parts[1] - parts[2]
        over = any(v is not None and abs(v) >= LIMIT for v in (total, final))
        method = _none(r.payment_method)
        violation = checks and (
            q is None
            or buyer is None
            or buyer not in members
            or seller not in members
            or number is None
            or len(number) > 20
            or number in taken
            or not first_holder
            or (method is not None and method not in METHODS)
            or price is None
            or price < 0
            or currency is None
            or len(currency) > 3
            or over
        )
        if status is not None and status != "ACTIVE":
            outcome = "ITEM_NOT_ACTIVE"
        elif checks and buyer is not None and seller is not None and buyer == seller:
            outcome = "SELF_PURCHASE"
        elif q is not None and stock is not None and q > stock:
            outcome = "INSUFFICIENT_STOCK"
        elif violation:
            outcome = "CONSTRAINT_VIOLATION"
        else:
            outcome = "ACCEPTED"
            if stock is not None:
                state[r.item_id][0] = stock - q
                if stock - q == 0:
                    state[r.item_id][1] = "SOLD_OUT"
        out[r.request_id] = (outcome, stock, status, final if outcome == "ACCEPTED" and not over else None)
    return out
