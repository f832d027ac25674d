"""Analysis operators, implemented as DataFrame transformations.

Tenant operators take rows with a `partner_name` column and include it in every key, because ids
and user names are not unique across partners.
"""
