FROM clean_geolocation
