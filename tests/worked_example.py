"""Synthetic sales for one report month, small enough to verify by hand. Empty fields are parsed as null.

The report month is March 2024: the current window starts in April 2023, the previous one in April 2022.
"""

import csv


def _records(text: str) -> list[dict[str, str | None]]:
    return [
        {name: value or None for name, value in row.items()}
        for row in csv.DictReader(text.strip().splitlines())
    ]


STORES = _records("""
country_key,store_key,chain_type_key,chain_type_desc
ITA,T1,HYP,Hyper
ITA,T2,SUP,Super
ITA,T3,CAC,Cash
ITA,T4,DIS,SUPECO
ITA,T5,PRX,Proxi
ESP,T1,HYP,Hyper
ESP,T6,OTH,
""")

SITES = _records("""
country_key,site_key,main_site_key
ITA,S1,T1
ITA,S2,T2
ITA,S3,T3
ITA,S4,T4
ITA,S5,T5
ESP,S1,T1
ESP,S6,T6
""")

CARDS = _records("""
card_key,account_key
-1,A0
C1,A1
C2,A1
C3,A2
C4,A3
C5,A4
""")

RECEIPT_HEADERS = _records("""
date_key,country_key,site_key,trx_key,trx_type,rec_src,\
activity_type,card_key,cust_id,business_brand,delivery_channel,business_service
2024-03-01,ITA,S1,i1,S,POS,STORE,C1,,,,
2024-03-31,ITA,S2,i2,S,POS,STORE,C2,,,,
2024-03-10,ITA,S1,i3,S,POS,ECM,C3,,,,
2024-03-11,ITA,S1,i4,S,POS,STORE,-1,,,,
2024-03-13,ITA,S3,i6,S,POS,STORE,C4,,,,
2024-03-14,ITA,S4,i7,S,POS,ECM,C4,,,,
2024-03-15,ITA,S9,i8,S,POS,STORE,C4,,,,
2023-03-31,ITA,S1,i9,S,POS,STORE,C1,,,,
2022-04-01,ITA,S2,i10,S,POS,STORE,C3,,,,
2022-09-09,ITA,S5,i11,S,POS,STORE,C4,,,,
2022-03-31,ITA,S1,i12,S,POS,STORE,C5,,,,
2023-04-01,ITA,S1,i13,S,POS,STORE,C5,,,,
2024-03-02,ESP,S1,e1,S,POS,STORE,,K1,main,,
2024-03-03,ESP,S1,e2,S,POS,STORE,,,main,,
2024-03-04,ESP,S1,e3,S,POS,STORE,,K2,Supeco,,
2024-03-05,ESP,S1,e4,S,POS,ECM,,K2,alcampo,HOME,Food
2024-03-06,ESP,S1,e5,S,POS,ECM,,K3,main,PICKUP_STORE,Food
2023-01-15,ESP,S1,e7,S,POS,STORE,,K1,main,,
2024-03-08,ESP,S6,e8,S,POS,STORE,,,main,,
2024-03-09,ESP,S1,e9,S,POS,STORE,,K4,,,
2024-03-10,ESP,S1,e10,S,POS,ECM,,K3,main,,Food
""")

RECEIPT_LINES = _records("""
date_key,country_key,site_key,trx_key,trx_type,rec_src,sal_amt_wtax,euro_rate,card_flag,promo_flag,sal_unit_qty,note
2024-03-01,ITA,S1,i1,S,POS,100,1,1,1,2,first day of the month
2024-03-01,ITA,S1,i1,S,POS,20,1,0,0,0.5,mixed card flags on one receipt; half unit
2024-03-31,ITA,S2,i2,S,POS,50,1,1,0,1,second card of household A1 in another banner
2024-03-10,ITA,S1,i3,S,POS,40,0.5,1,0,1,e-commerce override; currency conversion
2024-03-11,ITA,S1,i4,S,POS,30,1,0,0,1,sentinel card
2024-03-12,ITA,S1,i5,S,POS,10,1,0,0,1,no header: revenue but no transaction
2024-03-13,ITA,S3,i6,S,POS,999,1,1,0,1,dropped: CAC store
2024-03-14,ITA,S4,i7,S,POS,999,1,1,0,1,dropped: excluded chain even though ECM
2024-03-15,ITA,S9,i8,S,POS,999,1,1,0,1,dropped: unknown site
2023-03-31,ITA,S1,i9,S,POS,1,1,1,0,1,last day of the previous window
2022-04-01,ITA,S2,i10,S,POS,1,1,1,0,1,first day of the previous window; A2 changes banner
2022-09-09,ITA,S5,i11,S,POS,1,1,1,0,1,lost in a banner that gets no row
2022-03-31,ITA,S1,i12,S,POS,1,1,1,0,1,one day before the previous window
2023-04-01,ITA,S1,i13,S,POS,1,1,1,0,1,first day of the current window
2024-03-02,ESP,S1,e1,S,POS,80,1,0,1,2,cardholder through cust_id; card_flag ignored
2024-03-03,ESP,S1,e2,S,POS,20,1,1,0,1,anonymous: gained is 0 and not NULL
2024-03-04,ESP,S1,e3,S,POS,999,1,1,0,1,dropped: brand in any case
2024-03-05,ESP,S1,e4,S,POS,15,1,1,0,1,dropped by the brand preset only
2024-03-06,ESP,S1,e5,S,POS,25,1,1,0,1,dropped by the channel preset only
2024-03-07,ESP,S1,e6,S,POS,999,1,0,0,1,dropped: no header
2023-01-15,ESP,S1,e7,S,POS,1,1,1,0,1,makes K1 retained
2024-03-08,ESP,S6,e8,S,POS,0,1,0,0,1,NULL banner; zero denominators
2024-03-09,ESP,S1,e9,S,POS,999,1,1,0,1,dropped: NULL brand
2024-03-10,ESP,S1,e10,S,POS,5,1,1,0,1,NULL channel: dropped by the channel preset only
""")

EXPECTED = _records("""
profile,Country,Enseigne,CA_Tous_Clients,CA_Porteurs,CA_promo,Nb_transactions_Tous_Clients,Nb_transactions_porteurs,\
Nb_foyers,nb_articles,nb_articles_porteur,nb_foyers_constants,nb_foyers_gagnes,nb_foyers_perdus
ITA,IT,Hyper,160,100,100,2,1,1,5,2,1,1,
ITA,IT,Super,50,50,,1,1,1,1,1,,1,1
ITA,IT,E-commerce,20,20,,1,1,1,1,1,,1,
ITA,IT,Total Group,230,170,100,4,3,2,7,4,2,1,1
ESP-channel,SP,Hyper,100,80,80,2,1,1,3,2,1,0,
ESP-channel,SP,E-commerce,15,15,,1,1,1,1,1,,1,
ESP-channel,SP,Total Group,0,,,1,0,0,1,,1,1,
ESP-channel,SP,Total Group,115,95,80,4,2,2,5,3,1,1,
ESP-brand,SP,Hyper,100,80,80,2,1,1,3,2,1,0,
ESP-brand,SP,E-commerce,30,30,,2,2,1,2,2,,1,
ESP-brand,SP,Total Group,0,,,1,0,0,1,,1,1,
ESP-brand,SP,Total Group,130,110,80,5,3,2,6,4,1,1,
""")
