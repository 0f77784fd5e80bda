SELECT * EXCLUDE (search_term, fetched_at) FROM {{page_adverts}}
