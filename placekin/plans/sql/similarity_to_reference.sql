SELECT * FROM {{locale_similarity}} WHERE locale = 'US:ST:MN'
