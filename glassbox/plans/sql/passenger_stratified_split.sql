SELECT passenger_id, survived, split FROM psplit
