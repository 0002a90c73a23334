SELECT response_id, country_name, comp_usd, comp_adjusted FROM facts
