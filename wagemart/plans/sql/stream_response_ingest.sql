SELECT response_id, country_name, region, experience_band, pay, pay_adjusted FROM untrimmed
