SELECT district, 'https://site00.example/for-sale/budapest-district-' || district || '/20-200-mft' AS base_url FROM districts
