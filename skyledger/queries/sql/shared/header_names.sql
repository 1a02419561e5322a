-- The header names that a flight file must have.
SELECT [
    'Year', 'Month', 'DayofMonth', 'DayOfWeek', 'FlightDate', 'Reporting_Airline', 'DOT_ID_Reporting_Airline',
    'Flight_Number_Reporting_Airline', 'OriginAirportID', 'Origin', 'OriginCityName', 'OriginState',
    'DestAirportID', 'Dest', 'DestCityName', 'DestState', 'CRSDepTime', 'DepTimeBlk', 'DepDelay', 'DepDel15',
    'ArrDelay', 'ArrDelayMinutes', 'ArrDel15', 'Cancelled', 'CancellationCode', 'Diverted', 'Flights', 'Distance'
] AS required
